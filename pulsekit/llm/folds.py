"""Keyed folds: which rows a model may learn from, decided by the row's own key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str | Column, folds: int, fold: int) -> Column:
    """True where crc32 of the key's text leaves this remainder; a null key counts as ""."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold


def bounded_sample(rows: DataFrame, limit: int, seed: int) -> DataFrame:
    """About nine tenths of ``limit`` rows, or all if there are fewer; never more than ``limit``."""
    share = min(1.0, 0.9 * limit / max(rows.count(), 1))
    return rows if share >= 0.9 else rows.sample(fraction=share, seed=seed).limit(limit)
