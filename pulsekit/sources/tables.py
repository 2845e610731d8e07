"""Readers for the Parquet tables a survey data folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (schema comes from the files)."""
    return spark.read.parquet(table_path(data_dir, name))


def landing_glob(data_dir: str, name: str) -> str:
    """Glob of a table's landing files (``<name>*.parquet``), as streams read them.

    File streams watch a folder or a glob; a glob lets new files named after
    the table land beside it.
    """
    return f"{data_dir.rstrip('/')}/{name}*.parquet"
