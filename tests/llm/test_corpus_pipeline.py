"""The corpus pipeline, stage by stage, on made-up documents with odd rows among them."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def folder(spark, path, docs, labels):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def made_up_documents():
    """Clean texts, texts with an insult, copies, near copies, personal data, and null and empty ones."""
    rng = random.Random(6)
    words = [a + b + c for a in "bdfgklmp" for b in "aeiou" for c in ("rn", "lt", "sk")]
    docs = []
    for i in range(300):
        own = rng.choices(words, k=60)
        if i % 10 == 0:
            own = [w if j % 4 else "snarfle" for j, w in enumerate(own)]
        docs.append([i, " ".join(own), "en", rng.choice(["a", "b", None]), 0])
    docs[4][1] = " ".join(rng.choices(words, k=4000))  # one more word hardly changes a long text
    docs += [[1000 + i, docs[i][1], "en", "a", 0] for i in (1, 2, 3)] + [[1003, docs[4][1] + " end", "en", "a", 0]]
    docs[5][1] += " write to some.one@example.org today"
    docs += [[2000, None, None, None, None], [2001, "", "en", "a", 0], [2001, "", "en", "a", 0]]
    labels = [(i, 1, int(i % 10 == 0)) for i in range(0, 300, 2)] + [(7, 0, 1)]
    return docs, labels


def test_every_stage_does_its_part(spark, scratch):
    docs, labels = made_up_documents()
    path = folder(spark, f"{scratch}/data", docs, labels)
    rows = spark.read.parquet(f"{path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, path)
        rows.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        rows = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept[name] = rows
        if name != "token ids":
            assert rows.dtypes == [tuple(c.split(" ")) if "long" not in c else (c.split(" ")[0], "bigint") for c in SCHEMA.split(", ")]
    ids = {name: [r.doc_id for r in df.select("doc_id").collect()] for name, df in kept.items()}
    toxic = {*range(0, 300, 10), 7}
    assert sorted(ids["toxicity"]) == sorted(d[0] for d in docs if d[0] not in toxic)
    # Copies, near copies and the texts without words leave one document each.
    assert sorted(ids["near duplicates"]) == sorted({*range(300), 2000} - toxic)
    text = kept["personal data"].where("doc_id = 5").first().text
    assert text.endswith("write to <email> today")
    assert len(set(ids["source mix"])) > 100 and set(ids["source mix"]) <= set(ids["near duplicates"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in kept["source mix"].collect()}
    for r in kept["token ids"].collect():
        assert r.token_ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids and r.n_tokens == len(r.token_ids)
    assert sorted(ids["token ids"]) == sorted(ids["source mix"])


def test_empty_table_gives_no_rows(spark, scratch):
    assert corpus_pipeline.run(spark, folder(spark, f"{scratch}/none", [], [])).count() == 0
