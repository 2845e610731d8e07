"""Runs of repeated passages against a plain search over all stretches."""

from __future__ import annotations

import hashlib
import random

from pulsekit.llm.periodic_runs import find_runs, runs_and_collapsed, summarise_runs


def plain_runs(words, min_length, min_periods):
    """Extend every period from every word; keep each stretch under its smallest period."""
    n, found = len(words), {}
    for period in range(1, n // min_periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start:
                length = end - start + period
                if length >= max(min_length, min_periods * period):
                    found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def collapse(words, runs):
    dropped = {i for s, length, p in runs for i in range(s + p, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    letters = "abc"[: rng.randint(1, 3)]
    words = []
    while len(words) < rng.choice([0, 5, 30, 120]):
        passage = rng.choices(letters, k=rng.randint(1, 9))
        words += passage * rng.choice([1, 1, 3, 5, 13])
        words = words[: max(0, len(words) - rng.randint(0, 2))] + rng.choices("abcdefgh", k=rng.randint(0, 3))
    return words


def test_runs_equal_plain_search():
    rng = random.Random(8)
    for min_length, min_periods in ((24, 3), (6, 2), (1, 2), (9, 4)):
        many = [random_words(rng) for _ in range(150)]
        arrays, collapsed = runs_and_collapsed([" \n".join(w) for w in many], min_length, min_periods)
        total = 0
        for words, runs, text in zip(many, arrays.to_pylist(), collapsed):
            expected = plain_runs(words, min_length, min_periods)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected, words
            assert text == collapse(words, expected)
            total += len(expected)
        assert total > 50


def test_texts_shorter_than_a_run():
    for texts in ([""], ["a b"], [], ["a a a", "", "a"]):
        arrays, collapsed = runs_and_collapsed(texts, 24, 3)
        assert arrays.to_pylist() == [[] for _ in texts] and collapsed == texts


def test_summary_and_odd_rows(spark):
    # Texts made up for the test; "runs" and "best" are columns of the input that clash.
    texts = [None, "", " \t", "a b c " * 9 + "d", "a " * 40_000, "x y " * 12 + "q " * 24, "x y " * 12 + "q " * 24, "Ä " * 24]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, best int")
    assert find_runs(docs).columns == ["doc_id", "text", "best", "runs", "collapsed"]
    found = {r.doc_id: r for r in summarise_runs(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert tuple(found[0])[1:] == tuple(found[1])[1:] == tuple(found[2])[1:]
    assert tuple(found[3])[1:] == (1, 0, 27, 3, 9000, digest("0,27,3\n"), digest("a b c d"))
    assert tuple(found[4])[1:6] == (1, 0, 40_000, 1, 40_000_000)
    assert tuple(found[5])[1:] == (2, 24, 24, 1, 24_000, digest("0,24,2\n24,24,1\n"), digest("x y q"))
    assert tuple(found[5])[1:] == tuple(found[6])[1:] and found[7].n_runs == 1
    assert summarise_runs(docs.limit(0)).count() == 0
