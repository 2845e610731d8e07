"""Operators against brute force, exact round trips and held-out rows, on rows built here."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from pulsekit.llm import vector_search
from pulsekit.llm.components import connected_components
from pulsekit.llm.language_id import predict_languages, train_language_model
from pulsekit.llm.personal_data import find_personal_data, seed_spans, span_text
from pulsekit.llm.sim_hash import close_pairs, fingerprints, link_fingerprints, xxh64_slices
from pulsekit.llm.source_mixing import measure, mix_sources
from pulsekit.llm.toxicity import score_toxicity, train_toxicity_model
from pulsekit.llm.url_rules import judge_urls
from pulsekit.llm.vector_links import link_vectors
from pulsekit.llm.vector_search import top_k
from pulsekit.llm.word_bpe import WordBpe, character_kinds


def groups(nodes, links):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def near_prints(count: int) -> list[int]:
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(20)]
    while len(prints) < count:
        x = rng.choice(prints)
        for _ in range(rng.randint(1, 5)):
            x ^= 1 << rng.randrange(64)
        prints.append(x)
    return prints


def test_components_of_paths_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(500, 400), (400, 500), (3, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups({n for link in links for n in link} - {3}, [x for x in links if x != (3, 3)])
    assert found == expected


def test_hashes_and_fingerprints_bit_by_bit():
    rng = random.Random(1)
    parts = [bytes(rng.randrange(256) for _ in range(n)) for n in [*range(1, 80), 256, 300]]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    hashes = xxh64_slices(np.frombuffer(b"".join(parts), dtype=np.uint8), starts, np.array([len(p) for p in parts]))
    assert hashes.tolist() == [xxhash.xxh64_intdigest(p, 42) for p in parts]
    texts = ["", "One", "one TWO", "a b\tc  d É", "w " * 700 + "x y z"]
    for text, found in zip(texts, fingerprints(texts, 3).tolist()):
        words = text.encode().lower().split()
        own = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        assert found == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in own) > len(own))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_find_all_close_pairs(radius):
    prints = np.array(near_prints(400), dtype=np.uint64)
    runs = np.arange(400) // 70
    found = {p for i, j in close_pairs(prints, runs, radius) for p in zip(i.tolist(), j.tolist())}
    assert found == {
        (i, j) for i in range(400) for j in range(i + 1, 400) if runs[i] == runs[j] and int(prints[i] ^ prints[j]).bit_count() <= radius
    }


@pytest.mark.parametrize("tile", [8, 4096])
def test_fingerprint_groups_with_small_and_large_tiles(spark, tile):
    prints = near_prints(300)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = link_fingerprints(spark.createDataFrame(rows, "node long, fingerprint long"), radius=3, tile=tile).collect()
    close = [(i, j) for i in range(300) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    assert groups(range(300), [(r.a, r.b) for r in links]) == groups(range(300), close)


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}" if i % 9 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = [r.asDict() for r in mix_sources(measure(docs), [5, 2, 1], max_epochs=1.5).collect()]
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        sizes[r["source"]] = r["source_size"]
        target[r["source"]] = r["target"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
    # Water-filling by hand: cap, share the rest again, until no source is above its cap.
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [5, 2, 1, 5, 2]))
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(1.5 * sizes[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        over = {s for s in weights if s not in capped and level * weights[s] > 1.5 * sizes[s]}
        if not over:
            break
        capped |= over
    for s, size in sizes.items():
        assert target[s] == pytest.approx(1.5 * size if s in capped else level * weights[s])
        assert abs(taken[s] - target[s]) < 60
    again = mix_sources(measure(docs.repartition(7)), [5, 2, 1], max_epochs=1.5).collect()
    assert {r.doc_id: r.copies for r in again} == {r["doc_id"]: r["copies"] for r in mixed}


@pytest.mark.parametrize("range_size", [0.5, 10])
def test_url_rules_against_brute_force(spark, range_size):
    rng = random.Random(5)

    def label() -> str:
        return rng.choice(["a", "b", "www", "a-b"])

    rules = {(".".join([*[label() for _ in range(rng.randint(0, 2))], rng.choice(["com", "net"])]), rng.choice(["/", "/x/", "/x/y/"])): rng.choice(["allow", "block"]) for _ in range(25)}
    urls = ["https://" + ".".join([*[label() for _ in range(rng.randint(0, 4))], rng.choice(["COM", "net", "org"])]) + rng.choice(["", "/", "/x/", "/x/y/z?q#f", "?/x/", "#a"]) for _ in range(600)]
    found = judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
        spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string"), default="none", range_size=range_size,
    ).collect()
    assert len(found) == 600
    for r in found:
        fits = [(-len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + r.host).endswith("." + h) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (min(fits)[1:] if fits else (None, "none")), urls[r.page_id]


def test_token_ids_equal_the_tokenizer_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        bpe = WordBpe(file.read())
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", " ", "It's 'SHE'd ''s", "<|startoftext|>Hi<|endoftext|> x", "ΣΑΣ ﬁ é é", "日本語 \U0001f600", "ab" * 3000, "!?" * 90, "x\x1cy\xa0z"]
    texts += ["".join(rng.choice("abcdeé'!1 \nß") for _ in range(rng.randint(1, 90))) for _ in range(300)]
    ids, counts = bpe.encode(texts)
    cuts = np.cumsum([0, *counts])
    for text, decoded, a, b in zip(texts, bpe.decode(ids, counts), cuts[:-1], cuts[1:]):
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids[a:b].tolist() == expected, text
        assert decoded.decode() == library.decode(expected, skip_special_tokens=False)


def test_kinds_of_characters_take_little_memory():
    tracemalloc.start()
    try:
        character_kinds.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 8_000_000
    finally:
        tracemalloc.stop()


def test_vector_links_and_search_against_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(40, 12))
    vectors = np.concatenate([points, points[rng.integers(0, 40, 160)] + rng.normal(scale=0.06, size=(160, 12))]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    exact = vectors.astype(np.float64)
    units = exact / np.linalg.norm(exact, axis=1)[:, None]
    close = [(i, j) for i in range(200) for j in range(i) if i % 3 == j % 3 and units[i] @ units[j] >= 0.98]
    assert close
    root = groups(range(200), close)
    found = {r.vec_id: r for r in link_vectors(table, tile=16).collect()}
    assert {i: found[i].component_id for i in found} == root
    assert all(found[i].n_links == sum(i in pair for pair in close) for i in range(200))
    grid = np.floor(256 * exact).astype(int)
    best = {}
    for r in top_k(table, table["vec_id"] % 10 == 0, k=5).collect():
        best.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in range(0, 200, 10):
        order = sorted((-int(grid[i] @ grid[q]), i) for i in range(200) if i != q)[:5]
        assert [best[q][k] for k in range(1, 6)] == [(i, -s) for s, i in order]


def test_queries_meet_vectors_in_bounded_groups(spark, monkeypatch):
    for name, rows in {"STORED_ROWS": 32, "QUERY_ROWS": 8, "GROUP_ROWS": 64}.items():
        monkeypatch.setattr(vector_search, name, rows)
    vectors = np.random.default_rng(5).integers(-3, 4, (600, 6))
    table = spark.createDataFrame([(i, v) for i, v in enumerate((vectors / 256).tolist())], "vec_id long, embedding array<double>")
    found = top_k(table, table["vec_id"] % 5 == 0, k=3)
    best = {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()}
    for q in range(0, 600, 5):
        order = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(600) if i != q)[:3]
        assert [best[q, rank] for rank in (1, 2, 3)] == [(i, -s) for s, i in order]
    # Queries grow with the table, so no machine may be sent all of them.
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_languages_of_rows_not_learned_from(spark):
    words = {"en": ["the", "house", "with", "many", "windows"], "de": ["das", "haus", "mit", "vielen", "fenstern"]}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 200"))
    found = predict_languages(docs.filter("doc_id >= 200"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)


def test_rare_languages_are_learned(spark):
    words = {"en": ["the", "house", "with", "many", "windows"], "fi": ["talo", "jossa", "on", "monta", "ikkunaa"]}
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en"] * 30_000 + ["fi"] * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 30003"))
    found = predict_languages(docs.filter("doc_id >= 29900"), model).collect()
    assert model.languages == ["en", "fi"] and all(r.lang_pred == r.lang for r in found)


def test_toxic_rows_not_learned_from(spark):
    # Insults and texts are made up for the test.
    rng = random.Random(7)
    plain = [f"{a}{b}lorn" for a in "bdfgklmp" for b in "aeiou"]
    rows, labels = [], []
    for i in range(600):
        toxic = i % 6 == 0
        rows.append((i, " ".join(rng.choices(plain + ["snarfle", "grubbish"] * (8 if toxic else 0), k=30))))
        if i < 400 and i % 5 == 0:
            labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_toxicity_model(docs.filter("doc_id < 400"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert all(r.predicted == int(r.doc_id % 6 == 0) for r in found)


def test_toxic_words_count_at_the_end_of_texts_without_spaces(spark):
    # Characters are drawn at random; one pair of them stands for an insult.
    rng = random.Random(9)
    plain, insult = [chr(0x4E00 + i) for i in range(60)], "\u9f98\u9750"
    rows = [(i, "".join(rng.choices(plain, k=40)) + (insult if i % 4 == 0 else "")) for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(0, 400, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    start = "".join(plain[:40])
    clean, toxic = (r.score for r in score_toxicity(spark.createDataFrame([(1, start), (2, start + insult)], "doc_id long, text string"), model).orderBy("doc_id").collect())
    assert clean < 0.5 < 0.7 < toxic


def test_fixed_formats_and_discovered_numbers(spark):
    # All addresses and numbers are made up for the test.
    text = "a@b.c_d@e.f x@y 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111 1111 1111 +1 (234) 555-0101 5"
    found = [text[a:b] for a, _, b in seed_spans(text)]
    assert found == ["a@b.c", "_d@e.f", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (234) 555-0101 5"]
    rows = [(i, f"reach me: +1 (234) 555-{1000 + i} today") for i in range(30)] + [(99, "reach me: (234) 555-9999 today"), (100, "sold 12 34 boxes")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: r.s for r in find_personal_data(docs).select("doc_id", span_text("spans").alias("s")).collect()}
    assert spans[0] == "phone:10:27" and spans[99] == "phone:10:24" and spans[100] == ""


def test_numbers_are_discovered_where_half_are_unseen(spark):
    # All numbers are made up for the test.
    texts = [f"call +1 (234) 555-{1000 + i} today" for i in range(40)] + [f"call 555-{2000 + i} soon" for i in range(40)]
    # Years follow the same word now and then, but mostly words that lead to no phone number.
    texts += [f"call {1900 + i} names" for i in range(20)] + [f"{w} {1900 + i} it rained" for i in range(60) for w in ("in", "since")]
    # Order numbers look like cards, and some pass the check of cards by chance.
    texts += [f"order {4000_0000_0000_0000 + 7 * i} came" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n, r.s) for r in find_personal_data(docs).selectExpr("doc_id", "size(seeds) n", "spans s").collect()}
    assert all(found[i][0] == 0 and [s.kind for s in found[i][1]] == [3] for i in range(40, 80))
    assert all(len(found[i][1]) == found[i][0] for i in range(80, len(texts)))


def test_folds_follow_the_keys_checksum(spark):
    from pulsekit.llm.folds import in_fold

    for r in spark.range(50).select("id", in_fold("id", 3, 1).alias("held")).collect():
        assert r.held == (zlib.crc32(str(r.id).encode()) % 3 == 1)
