"""Reproducible train/test assignment keyed by a record identity.

``DataFrame.randomSplit`` depends on partitioning, so the same seed can give
different rows on another cluster.  Here a record's part depends only on its
key and the seed (see ``split_unit``): reruns, repartitioning and added rows
never move a record, and the draw is independent of the record's content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import split_unit


def assign_part(df: DataFrame, keys: list[str], seed: int, first_share: float,
                first: str, second: str, column: str = "part") -> DataFrame:
    """Add ``part``: ``first`` when the record's draw is below ``first_share``."""
    return df.withColumn(column, part_expr(keys, seed, first_share, first, second))


def part_expr(keys: list[str], seed: int, first_share: float, first: str, second: str) -> Column:
    return F.when(split_unit(seed, *keys) < F.lit(first_share), F.lit(first)).otherwise(F.lit(second))


def split_30_70(df: DataFrame, keys: list[str], seed: int = 2) -> DataFrame:
    """30% ``test`` / 70% ``train``: the first part is the test set."""
    return assign_part(df, keys, seed, 0.3, "test", "train")


def split_60_40(df: DataFrame, keys: list[str], seed: int = 11) -> DataFrame:
    """60% ``train`` / 40% ``test``: the first part is the training set."""
    return assign_part(df, keys, seed, 0.6, "train", "test")
