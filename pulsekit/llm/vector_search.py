"""Exact top-k search by inner product with vector-approximation files.

Vectors are stored in blocks, each with an approximation that is computed once:
the cell of every component on a coarse grid.  For a block of queries, one scan of
the cells gives an upper bound of every score.  Exact vectors are then read only
where that bound reaches the k-th best exact score found so far, so the result is
certain.

Queries are a stated set of rows.  They are packed in blocks too.  Stored blocks are
dealt to lanes and query blocks to crowds, and every crowd meets every lane in a task
of its own.  Both hold a bounded number of vectors, and only what one task needs is
ever in one place: tables may grow without any machine holding all queries.

Rules: components are floor(256 * x) of the double x, and scores are exact while
sums stay below 2**53.  Vectors that are null or hold null or non-finite
components take no part; queries search vectors of their own length, other than
those with their own id.  Repeated rows count once.  Equal scores go to the
smaller id.  Fewer than k candidates are all returned; none gives no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.llm.vector_links import matrix, usable
from pulsekit.session import written
from pulsekit.sources.tables import read_table

STORED_ROWS = 4096
QUERY_ROWS = 512
# Most vectors of a lane or a crowd, and the lanes that a smaller table is dealt to.
GROUP_ROWS = 65536
LANES = 16
# Cells of each component's grid.
CELLS = 64
# Exact scores computed at once.
READ_ROWS = 65536
BLOCK = ["ids", "length", "values", "low", "width", "cells"]


def approximate(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of a block (lowest value and cell width of each component) and every vector's cells."""
    low = values.min(axis=0)
    width = np.floor((values.max(axis=0) - low) / CELLS) + 1
    return low, width, np.floor((values - low) / width).astype(np.uint8)


def pack_blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """One row per block: ids, length, exact components and approximation of up to ``rows`` vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                for start in range(0, own.num_rows, rows):
                    part = own.slice(start, rows)
                    values = np.floor(256 * matrix(part.column("vector")))
                    exact = values.astype(np.int16) if np.abs(values).max() < 1 << 15 else values
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.column("id").to_numpy().tobytes()]), pa.array([length], pa.int32()),
                         *[pa.array([x.tobytes()]) for x in (exact, *approximate(values))]],
                        names=[f"{prefix}_{name}" for name in BLOCK],
                    )

    blocks = max(1, -(-vectors.count() // rows))
    schema = ", ".join(f"{prefix}_{name} {'int' if name == 'length' else 'binary'}" for name in BLOCK)
    return vectors.repartition(blocks).mapInArrow(pack, schema)


def unpack(block: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact components of a block."""
    ids, data = np.frombuffer(block[f"{prefix}_ids"], dtype=np.int64), block[f"{prefix}_values"]
    short = len(data) == 2 * len(ids) * block[f"{prefix}_length"]
    return ids, np.frombuffer(data, dtype=np.int16 if short else np.float64).reshape(len(ids), -1)


class Best:
    """The k best (score, id) found so far for each of some queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries.astype(np.float64), k
        self.row, self.id, self.score = (np.empty(0, dtype=t) for t in (np.int64, np.int64, np.float64))
        #: The k-th best score of each query: what another vector has to reach.
        self.least = np.full(len(queries), -np.inf)

    def add(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        row, ids, score = (np.concatenate(x) for x in ((self.row, row), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[rank < self.k]
        self.least[row[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.row, self.id, self.score = row[rank < self.k], ids[kept], score[kept]

    def search(self, ids: np.ndarray, stored: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray) -> None:
        """Take in a stored block, reading only vectors whose bound reaches the k-th best score."""
        # A component lies between its cell's lower edge and width - 1 above it.
        edge = self.queries @ low
        above = np.maximum(self.queries, 0) @ (width - 1)
        below = np.minimum(self.queries, 0) @ (width - 1)
        # Sums of whole numbers are exact in single precision up to 2**24.
        kind = np.float32 if (np.abs(self.queries) @ width).max() * CELLS < 1 << 24 else np.float64
        bounds = (self.queries * width).astype(kind) @ cells.T.astype(kind)
        least = self.least
        if len(ids) > self.k and np.isinf(least).any():
            others = np.where(ids == self.query_ids[:, None], -np.inf, bounds)
            least = np.maximum(least, np.partition(others, -self.k, axis=1)[:, -self.k] + edge + below)
        row, at = np.nonzero(bounds >= (least - edge - above)[:, None])
        other = ids[at] != self.query_ids[row]
        row, at = row[other], at[other]
        for start in range(0, len(row), READ_ROWS):
            r, a = row[start : start + READ_ROWS], at[start : start + READ_ROWS]
            self.add(r, ids[a], np.einsum("ij,ij->i", self.queries[r], stored[a].astype(np.float64)))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the k vectors with the largest inner product for each query row."""
    rows = written(
        vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .filter(F.col("id").isNotNull() & usable("vector")).distinct(), "vectors"
    )
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    lane_rows = min(GROUP_ROWS, max(STORED_ROWS, rows.count() // LANES))
    lanes, crowds = max(1, -(-rows.count() // lane_rows)), max(1, -(-queries.count() // GROUP_ROWS))

    def dealt(blocks: DataFrame, ids: str, own: str, groups: int, other: str, others: int) -> DataFrame:
        """Every block in one group of its own kind, once for each group of the other kind."""
        return blocks.withColumn(own, F.pmod(F.xxhash64(ids), F.lit(groups)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    stored = dealt(pack_blocks(rows.select("id", "vector"), STORED_ROWS, "stored"), "stored_ids", "lane", lanes, "crowd", crowds)
    asked = dealt(pack_blocks(queries, QUERY_ROWS, "asked").select("asked_ids", "asked_length", "asked_values"),
                  "asked_ids", "crowd", crowds, "lane", lanes)

    def search(stored: pa.Table, asked: pa.Table) -> pa.Table:
        blocks = stored.to_pylist()
        found = [np.empty((3, 0), dtype=np.int64)]
        for query_block in asked.to_pylist():
            best = Best(*unpack(query_block, "asked"), k)
            for block in blocks:
                if block["stored_length"] == query_block["asked_length"]:
                    grid = [np.frombuffer(block[f"stored_{name}"]) for name in ("low", "width")]
                    cells = np.frombuffer(block["stored_cells"], dtype=np.uint8).reshape(-1, block["stored_length"])
                    best.search(*unpack(block, "stored"), *grid, cells)
            found.append(np.stack([best.query_ids[best.row], best.id, best.score.astype(np.int64)]))
        return pa.table(dict(zip(["query_id", "id", "score"], np.concatenate(found, axis=1))))

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        stored.groupBy("lane", "crowd").cogroup(asked.groupBy("lane", "crowd"))
        .applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
