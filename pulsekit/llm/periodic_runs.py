"""Find stretches of a text that repeat a short passage over and over, and collapse them.

A run is a stretch of words with smallest period p (words p apart are equal) that
no neighbouring word extends.  Its start and the place one period later begin two
equal passages that differ in the word before and the word after: a maximal pair,
p apart, overlapping by the run's length less p.  All such pairs come from the tree
of LCP intervals over the sorted suffixes, visited from the deepest interval up.
Each interval keeps where its passage occurs, in text order, with the word to the
left as the occurrence's class; when two intervals meet, only neighbours in that
order can be one smallest period apart, and only those of different classes are
maximal to the left.  A pair that meets the length limits is a run as it stands.

Only texts in which some passage of the least possible overlap occurs twice are
sorted; a hash of every window finds them.

Rules: a null text has no words and no runs; equal rows get equal results; an empty
table gives an empty result.  Input columns named like an added one are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.llm.arrow_text import Words, add_text_columns, gather_ragged

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def texts_with_repeats(ids: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Indices of texts in which some window of ``width`` words may occur twice.

    ``bounds`` are the word positions at which each text begins, and the end.
    """
    hashes = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    base, done = 0xBF58476D1CE4E5B9, 1
    while done < width:
        step = min(done, width - done)
        # Windows of ``done`` words, ``step`` apart, cover done + step words.
        hashes = hashes[: max(0, len(hashes) - step)] * np.uint64(pow(base, step, 1 << 64)) + hashes[step:]
        done += step
    text = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - width + 1, 0))
    first = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - width + 1, 0))])
    windows = hashes[np.arange(len(text)) - first[text] + bounds[text]] + text.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    in_order = np.sort(windows)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    return np.unique(text[np.isin(windows, twice)]) if len(twice) else text[:0]


def sorted_suffixes(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions in the order of the suffixes that begin there, and the overlap of each with the one before.

    Suffixes end with their text and are sorted text by text.
    """
    n = len(ids)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    keys = text.astype(np.int64) << 32 | ids
    levels = []
    width = 1
    while True:
        distinct, rank = np.unique(keys, return_inverse=True)
        levels.append(np.append(rank, -1).astype(np.int32))
        if len(distinct) == n:
            break
        later = np.minimum(np.arange(n) + width, n - 1)
        keys = rank.astype(np.int64) << 32 | np.where(np.arange(n) + width < end, rank[later] + 1, 0)
        width *= 2
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    overlap = np.zeros(max(n - 1, 0), dtype=np.int64)
    for level in range(len(levels) - 2, -1, -1):
        equal = levels[level][a] == levels[level][b]
        step = equal.astype(np.int64) << level
        a, b, overlap = a + step, b + step, overlap + step
    return order, np.concatenate([[0], overlap])


def maximal_runs(ids: np.ndarray, bounds: np.ndarray, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of the texts, by word position, in order."""
    least = -(-min_length * (min_periods - 1) // min_periods)
    order, overlap = sorted_suffixes(ids, bounds)
    left = np.concatenate([[-1], ids[:-1]])
    left[bounds[:-1][np.diff(bounds) > 0]] = -1
    word_before = left.tolist()
    runs: list[tuple[int, int, int]] = []

    def meet(a: int, b: int, depth: int) -> None:
        period = b - a
        if depth >= (min_periods - 1) * period and depth + period >= min_length:
            # Two text beginnings share the class -1 but never meet: they are in different texts.
            if word_before[a] != word_before[b]:
                runs.append((a, depth + period, period))

    def merged(one: list[int], other: list[int], depth: int) -> list[int]:
        few, many = (one, other) if len(one) < len(other) else (other, one)
        places = [bisect_left(many, x) for x in few]
        for i, (x, at) in enumerate(zip(few, places)):
            if at and (i == 0 or places[i - 1] != at):
                meet(many[at - 1], x, depth)
            if at < len(many) and (i + 1 == len(few) or places[i + 1] != at):
                meet(x, many[at], depth)
        if len(few) == 1:
            insort(many, few[0])
        else:
            many += few
            many.sort()
        return many

    deep = np.flatnonzero(overlap >= least)
    if not len(deep):
        return runs
    cuts = np.flatnonzero(np.diff(deep) > 1) + 1
    for first, last in zip(deep[np.concatenate([[0], cuts])], deep[np.concatenate([cuts - 1, [len(deep) - 1]])]):
        # Open intervals, each with its overlap with the one below it.
        stack = [(0, [int(order[first - 1])])]
        for position, depth in zip(order[first : last + 1].tolist(), overlap[first : last + 1].tolist()):
            while stack[-1][0] > depth:
                own, positions = stack.pop()
                below, others = stack.pop()
                stack.append((below, merged(others, positions, own)))
            stack.append((depth, [position]))
        while len(stack) > 1:
            own, positions = stack.pop()
            below, others = stack.pop()
            stack.append((below, merged(others, positions, own)))
    return sorted(runs)


def runs_and_collapsed(texts: list[str], min_length: int, min_periods: int) -> tuple[pa.Array, list[str]]:
    """Each text's runs, and its words without the repetitions, joined by spaces."""
    encoded = [t.encode() for t in texts]
    words = Words(encoded)
    bounds = words.bounds.astype(np.int64)
    collapsed = [b" ".join(t.split()).decode() for t in encoded]
    ids, _ = words.distinct()
    found = texts_with_repeats(ids, bounds, -(-min_length * (min_periods - 1) // min_periods))
    sizes = words.counts[found]
    own = ids[gather_ragged(bounds[found], sizes)]
    own_bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in maximal_runs(own, own_bounds, min_length, min_periods) if len(own) else []:
        at = int(np.searchsorted(own_bounds, start, side="right")) - 1
        runs[found[at]].append((start - int(own_bounds[at]), length, period))
    for i in found:
        if runs[i]:
            kept = np.ones(words.counts[i], dtype=bool)
            for start, length, period in runs[i]:
                kept[start + period : start + length] = False
            split = encoded[i].split()
            collapsed[i] = b" ".join(split[j] for j in np.flatnonzero(kept)).decode()
    return pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(RUN_TYPE)), collapsed


def find_runs(
    docs: DataFrame, min_length: int = 24, min_periods: int = 3, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``runs`` (start, length and period in words, by start then period) and the ``collapsed`` text.

    The collapsed text leaves out each word that some run holds after its first period.
    """
    return add_text_columns(
        docs, "runs array<struct<start:long,length:long,period:long>>, collapsed string",
        lambda texts: runs_and_collapsed(texts, min_length, min_periods), text_col, keep,
    )


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""
    return F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the most repeated one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs, keep=["doc_id"]).withColumn("best", most_repeated(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
