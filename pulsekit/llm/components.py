"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a, b); component is the smallest node reachable.

    Each round lets all neighbours of a node meet at its smallest neighbour and
    then follows that neighbour's own smallest one, so paths shrink by half or
    more.  It ends when links no longer change: every node then points at the
    smallest of its component.  Nodes with very many links are spread by a salt.
    """
    salt = F.pmod(F.xxhash64("v"), F.lit(8)).cast("int")
    edges = written(
        links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).filter("v <> u").distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.col("u").cast("decimal(38,0)")), F.sum(F.col("v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
                edges.select("u", "u").distinct()
            )
        before = state
        least = edges.groupBy("v").agg(F.min("u").alias("p"))
        met = (
            edges.join(least, "v")
            .select(F.explode(F.array(F.struct("v", F.col("p").alias("u")), F.struct(F.col("u").alias("v"), F.col("p").alias("u")))).alias("e"))
            .select("e.v", "e.u").filter("v <> u").distinct()
        )
        onward = least.select(F.col("v").alias("u"), "p", F.explode(F.array(*map(F.lit, range(8)))).alias("salt"))
        edges = written(
            met.withColumn("salt", salt).join(onward, ["u", "salt"], "left").select("v", F.coalesce("p", "u").alias("u")).distinct(),
            "links",
        )


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 linked by pairs (a, b): the smallest node of each one's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (jump := new[new] != new).any():
            new[jump] = new[new[jump]]
        if (new == root).all():
            return root
        root = new
