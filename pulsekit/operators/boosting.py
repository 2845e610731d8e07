"""Boosted regression trees for yes/no labels, fitted by distributed sums over coded records.

Each factor's values are cut into a few ranges, so a record takes one byte per
factor and the records of a large survey stay in memory.  A level of a tree is one
pass: each task adds up what the trees so far leave unexplained, by node, factor and
range, and Spark adds up the tasks.  A few thousand numbers come back, however many
rows there are.  Loss, splits and weights are those of ``pyspark.ml``'s ``GBTClassifier``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import persisted

RANGES = 32
# Trees after the first count for a tenth, so that no single one decides.
LATER_WEIGHT = 0.1
# Factors with more distinct values than this are cut at approximate quantiles.
COUNTED_VALUES = 10_000
# Records worked on together: enough to outweigh the calls, few enough for a core's cache.
BLOCK_ROWS = 50_000


@dataclass
class Tree:
    """``levels`` hold each node's factor and last range going left; ``values`` belong to the leaves."""

    levels: list[list[tuple[int, int]]]
    values: np.ndarray | None = None

    def places(self, codes: np.ndarray) -> np.ndarray:
        """The node below the last level, from the left, that each record falls into."""
        turns, place = [], np.zeros(codes.shape[1], dtype=np.min_scalar_type(2 ** len(self.levels) - 1))
        for level in self.levels:
            right = [codes[factor] > last for factor, last in level]
            for turn in reversed(turns):
                # Picks b where the record turned right and a elsewhere.
                right = [a ^ (turn & (a ^ b)) for a, b in zip(right[::2], right[1::2])]
            turns.append(right[0])
            place = 2 * place + right[0]
        return place


@dataclass
class BoostedTrees:
    """Trees whose values add up to half the log odds."""

    label: str
    factors: list[str]
    cuts: list[np.ndarray]
    trees: list[Tree]

    def scored(self, rows: DataFrame) -> DataFrame:
        """The rows' labels with their probability ``p`` of being 1."""
        factors, cuts, trees, label = self.factors, self.cuts, self.trees, self.label

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                y, *x = batch.columns
                p = 1.0 / (1.0 + np.exp(-2.0 * _margins(trees, _codes(x, cuts))))
                yield pa.RecordBatch.from_arrays([y, pa.array(p)], names=[label, "p"])

        return rows.select(F.col(label).cast("double"), *factors).mapInArrow(run, f"`{label}` double, p double")


def _codes(columns: list[pa.Array], cuts: list[np.ndarray]) -> np.ndarray:
    """The range of each value, one row per factor."""
    return np.stack([np.searchsorted(c, x.to_numpy(zero_copy_only=False)) for c, x in zip(cuts, columns)]).astype(np.uint8)


def _margins(trees: list[Tree], codes: np.ndarray) -> np.ndarray:
    total = np.zeros(codes.shape[1])
    for tree in trees:
        total += tree.values[tree.places(codes)]
    return total


def _cuts(rows: DataFrame, factors: list[str]) -> list[np.ndarray]:
    """Per factor, the bounds between its values or, if there are many, between ranges of like size."""
    long = rows.select(*[F.col(c).cast("double") for c in factors]).unpivot([], factors, "factor", "value")
    with persisted(long.groupBy("factor", "value").agg(F.count(F.lit(1)).alias("n"))) as counts:
        sizes = dict(counts.groupBy("factor").count().collect())
        many = [c for c in factors if sizes[c] > COUNTED_VALUES]
        found = {c: [] for c in factors}
        for factor, value, n in counts.where(~F.col("factor").isin(many)).collect():
            found[factor].append((value, n))
    cuts = {c: _even_cuts(*np.array(sorted(found[c])).T) for c in factors if c not in many}
    if many:
        shares = [i / RANGES for i in range(1, RANGES)]
        cuts |= {c: np.unique(q) for c, q in zip(many, rows.approxQuantile(many, shares, 0.001))}
    return [cuts[c] for c in factors]


def _even_cuts(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    between = (values[1:] + values[:-1]) / 2
    if len(between) < RANGES:
        return between
    upto, share = np.cumsum(counts), counts.sum() / RANGES
    cuts, target = [], share
    for i, bound in enumerate(between):
        if abs(upto[i] - target) < abs(upto[i + 1] - target):
            cuts.append(bound)
            target += share
    return np.array(cuts)


def _coded(rows: DataFrame, label: str, factors: list[str], cuts: list[np.ndarray]) -> RDD:
    """Blocks of records: their labels as -1 and 1, and their codes."""

    def block(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        signs, codes = (np.concatenate(parts, axis=-1) for parts in zip(*held))
        return pa.RecordBatch.from_arrays([pa.array([signs.tobytes()]), pa.array([codes.tobytes()])], names=["signs", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            y, *x = batch.columns
            held.append(((2 * y.to_numpy(zero_copy_only=False) - 1).astype(np.int8), _codes(x, cuts)))
            n += batch.num_rows
            if n >= BLOCK_ROWS:
                yield block(held)
                held, n = [], 0
        if n:
            yield block(held)

    return rows.select(label, *factors).mapInArrow(run, "signs binary, codes binary").rdd.map(tuple)


def _node_sums(blocks: RDD, width: int, trees: list[Tree], grown: Tree) -> np.ndarray:
    """Records and their unexplained rest, added up by node of the next level, factor and range."""
    nodes = 2 ** len(grown.levels)

    def run(part: Iterator[tuple[bytes, bytes]]) -> Iterator[np.ndarray]:
        sums = np.zeros((2, width, nodes * RANGES))
        for signs, codes in part:
            y = np.frombuffer(signs, dtype=np.int8).astype(np.float64)
            x = np.frombuffer(codes, dtype=np.uint8).reshape(width, -1)
            rest = 4 * y / (1 + np.exp(2 * y * _margins(trees, x))) if trees else y
            node = grown.places(x).astype(np.intp) * RANGES
            for i in range(width):
                place = node + x[i]
                sums[0, i] += np.bincount(place, minlength=nodes * RANGES)
                sums[1, i] += np.bincount(place, rest, minlength=nodes * RANGES)
        yield sums

    # Jobs this short spend most of their time on planning, which an RDD does without.
    return blocks.mapPartitions(run).treeReduce(np.add).reshape(2, width, nodes, RANGES).transpose(2, 0, 1, 3)


def _best_split(n: np.ndarray, rest: np.ndarray) -> tuple[tuple[int, int], list[float]]:
    """The split of a node that lowers the variance most, and the mean rest on its two sides."""
    left_n, left = n.cumsum(axis=1), rest.cumsum(axis=1)
    all_n, total = left_n[0, -1], left[0, -1]
    right_n, right = all_n - left_n, total - left
    valid = (left_n > 0) & (right_n > 0)
    gain = np.where(valid, left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1), 0) - total**2 / max(all_n, 1)
    best = np.unravel_index(np.argmax(gain), gain.shape)
    if not valid[best] or gain[best] <= 0:
        # Nothing to gain: all records go left.
        return (0, RANGES), [total / max(all_n, 1), 0.0]
    return (int(best[0]), int(best[1])), [left[best] / left_n[best], right[best] / right_n[best]]


def fit_boosted_trees(rows: DataFrame, label: str, factors: list[str], trees: int, depth: int) -> BoostedTrees:
    """Trees fitted one after another, each to what those before it leave unexplained.

    ``rows`` hold both labels, 0 and 1, and no nulls.  They are read a few times, their codes once per level.
    """
    cuts, done = _cuts(rows, factors), []
    blocks = _coded(rows, label, factors, cuts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(trees):
            tree = Tree([])
            for _ in range(depth):
                splits = [_best_split(*node) for node in _node_sums(blocks, len(factors), done, tree)]
                tree.levels.append([split for split, _ in splits])
            tree.values = np.array([v for _, means in splits for v in means]) * (LATER_WEIGHT if done else 1.0)
            done.append(tree)
    finally:
        blocks.unpersist()
    return BoostedTrees(label, factors, cuts, done)
