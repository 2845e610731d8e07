"""Packing documents into sequences: exact round trips, and optimal results on small instances."""

from __future__ import annotations

import functools
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsekit.llm.sequence_packing import cut_pieces, dominating_set, joined_sequences, pack_pieces, plan_sequences


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences that hold pieces of these lengths, by trying everything."""

    @functools.cache
    def search(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        own, rest = left[0], left[1:]
        options = [search(rest, tuple(sorted((*rooms, capacity - own))))]
        for i, room in enumerate(rooms):
            if room >= own and room not in rooms[:i]:
                options.append(search(rest, tuple(sorted((*rooms[:i], room - own, *rooms[i + 1 :])))))
        return min(options)

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(4)
    fixed = 0
    for _ in range(1500):
        capacity = rng.choice([10, 16, 23])
        lengths = [rng.randint(rng.choice([1, 3, 5]), capacity) for _ in range(rng.randint(1, 8))]
        own = max(lengths)
        count = np.bincount(lengths, minlength=capacity + 1)
        beside = dominating_set(count, own, capacity)
        if beside is None:
            continue
        assert own + sum(beside) <= capacity
        rest = list(lengths)
        for length in (own, *beside):
            rest.remove(length)
        assert 1 + fewest(tuple(rest), capacity) == fewest(tuple(lengths), capacity), (lengths, beside, capacity)
        fixed += len(beside) == 2
    assert fixed > 10


def test_plan_places_every_piece_once_and_wastes_little():
    rng = np.random.default_rng(1)
    for capacity, high, n in ((16, 16, 7), (100, 100, 3000), (2048, 900, 20_000), (2048, 2048, 5000), (10, 10, 0)):
        lengths = rng.integers(1, high + 1, n)
        count = np.bincount(lengths, minlength=capacity + 1)
        steps = plan_sequences(count, capacity)
        spans, placed = {}, np.zeros(capacity + 1, dtype=int)
        for length, rank, each, first, many, offset in steps.tolist():
            assert rank == placed[length]
            placed[length] += each * many
            for sequence in range(first, first + many):
                spans.setdefault(sequence, []).extend((offset + i * length, length) for i in range(each))
        assert (placed == count).all()
        for own in spans.values():
            own.sort()
            assert [o for o, _ in own] == [sum(x for _, x in own[:i]) for i in range(len(own))]
            assert sum(x for _, x in own) <= capacity
        # The longer half of all pieces, or the sum of all lengths, bounds the number from below.
        bound = max(-(-int(lengths.sum()) // capacity), int((lengths > capacity / 2).sum()))
        assert len(spans) <= bound * 1.02 + 1


def test_sequences_hold_the_ids_of_all_documents(spark):
    # Texts made up for the test: null, empty, repeated, special tokens, several scripts and very long ones.
    texts = [None, "", " ", "one two", "one two", "a<|endoftext|>b", "x" * 9000, "Zażółć gęślą 東京 🎉 ’s it's\n\n  z", *["word " * n for n in range(0, 6000, 97)]]
    docs = spark.createDataFrame([(i // 2, t, "p", "o") for i, t in enumerate(texts)], "doc_id long, text string, piece string, offset string")
    packed = pack_pieces(cut_pieces(docs.repartition(5), vocabulary())).cache()
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = sorted((i // 2, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])) for i, t in enumerate(texts))
    sequences = {r.sequence_id: np.frombuffer(r.token_ids, dtype="<u4").tolist() for r in joined_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 2048
    pieces = sorted(packed.collect(), key=lambda r: (r.doc_id, r.start))
    found, open_ = [], {}
    for r in pieces:
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert ids == np.frombuffer(r.token_ids, dtype="<u4").tolist()
        assert r.piece == 0 or r.length == 2048
        open_.setdefault(r.doc_id, []).extend(ids)
    for doc_id, ids in open_.items():
        found.append((doc_id, len(ids), sum(ids)))
    total = {}
    for doc_id, ids in expected:
        n, s = total.get(doc_id, (0, 0))
        total[doc_id] = (n + len(ids), s + sum(ids))
    assert sorted(found) == sorted((d, n, s) for d, (n, s) in total.items())
    assert sum(map(len, sequences.values())) == sum(len(ids) for _, ids in expected)
    assert packed.agg(F.countDistinct("sequence_id", "offset")).first()[0] == packed.count()


def test_empty_table_gives_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(cut_pieces(docs, vocabulary())).count() == 0
