"""Near-duplicate vectors: all pairs of one label whose cosine reaches a threshold.

Vectors of a label are dealt to tiles, and every pair of tiles is multiplied
once, in 8-bit integers.  Each vector carries the length of what rounding took
from it, which bounds how far a quantised cosine can be from the true one.
Only pairs whose upper bound reaches the threshold are computed again, in double
precision.  A pair of tiles returns each vector's number of links and the links
that hold its groups together, never all pairs.

Rules: vectors that are null, zero, or hold null or non-finite components link
with nothing, nor do vectors without a label; only vectors of equal length are
compared.  Repeated rows count once, and vectors that share an id are one node.
Rows without an id come back with no links and no component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.components import connected_components, local_roots, written
from pulsekit.sources.tables import read_table

TILE = 2048
# Rows of one tile multiplied at once.
STRIP = 256


def usable(vector: str) -> F.Column:
    """True for arrays of finite numbers, not empty."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix of doubles."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, their scale, and the length of the rounding error of each unit vector."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(units - codes * scale[:, None], axis=1) + 1e-12


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float):
    """Positions (i, j) with cosine of left[i] and right[j] at or above the threshold, strip by strip."""
    norms = [np.linalg.norm(x, axis=1) for x in (left, right)]
    (a, a_scale, a_error), (b, b_scale, b_error) = (quantise(x / n[:, None]) for x, n in zip((left, right), norms))
    # Sums of products of 8-bit codes are exact in single precision up to about 1,000 components.
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    b_codes = b.astype(kind).T
    for start in range(0, len(left), STRIP):
        rows = slice(start, start + STRIP)
        near = (a[rows].astype(kind) @ b_codes) * a_scale[rows, None] * b_scale
        slack = a_error[rows, None] + b_error + 3 * a_error[rows, None] * b_error
        i, j = np.nonzero(near + slack >= threshold)
        for part in range(0, len(i), 1 << 16):
            p, q = i[part : part + (1 << 16)] + start, j[part : part + (1 << 16)]
            cosine = np.einsum("ij,ij->i", left[p], right[q]) / (norms[0][p] * norms[1][q])
            yield p[cosine >= threshold], q[cosine >= threshold]


def link_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
    label_col: str = "label", tile: int = TILE,
) -> DataFrame:
    """(id, n_links, component_id, kept) of every vector's id; kept is true for one of each component."""
    rows = vectors.select(F.col(id_col).alias("node"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    able = (
        rows.filter(F.col("node").isNotNull() & F.col("label").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0))
        .distinct()
        .withColumn("length", F.size("vector"))
    )
    able = written(able, "vectors")
    tiles = able.groupBy("label", "length").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(F.least(t, "own").alias("low"), F.greatest(t, "own").alias("high"))
    )
    dealt = (
        able.join(tiles, ["label", "length"]).withColumn("own", own)
        .select("node", "vector", "label", "length", "own", F.explode(pairs).alias("t"))
        .select("node", "vector", "label", "length", "own", "t.low", "t.high")
    )

    def multiply(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        node, side = table["node"].to_numpy(), table["own"].to_numpy()
        values = matrix(table["vector"])
        first, second = np.flatnonzero(side == low), np.flatnonzero(side == high)
        links = np.zeros(len(node), dtype=np.int64)
        root = np.arange(len(node))
        for i, j in linked_pairs(values[first], values[second], threshold):
            i, j = first[i], second[j]
            new = (node[i] != node[j]) & ((low != high) | (i < j))
            i, j = i[new], j[new]
            np.add.at(links, i, 1)
            np.add.at(links, j, 1)
            root = local_roots(len(node), np.concatenate([np.arange(len(node)), i]), np.concatenate([root, j]))
        some = np.flatnonzero(links)
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    found = written(
        dealt.groupBy("label", "length", "low", "high").applyInArrow(multiply, "node long, links long, root long"), "vector-links"
    )
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "node")
    return (
        rows.select("node").distinct().join(counts, "node", "left").join(groups, "node", "left")
        .select(
            F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.coalesce(component == F.col("node"), F.lit(False)).alias("kept"),
        )
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links of cosine 0.98 or more within their label."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)
