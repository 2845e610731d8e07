"""Reading survey CSV files and LibSVM folders from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header row.

    With a ``schema`` no inference pass runs and malformed cells become null
    (``PERMISSIVE`` mode); without one, types are inferred from the data.
    The schema applies by position, so every file must share one column
    order; files that order their columns differently are read line by line
    and matched by header name (``pulsekit.sources.csv_lines``).
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read every part file of a LibSVM folder as ``(label, features)``.

    Pass ``num_features`` so trailing slots that never occur keep the width;
    without it Spark infers the width from the largest index seen.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)
