"""Feature encoding: labeled sparse vectors, hashed vectors and LibSVM lines.

Encodings are projections -- no shuffle.  Sparse vectors are represented as
``slots``/``values`` arrays for tables and as ``pyspark.ml`` vectors for
training; the layout is fixed by name order, so every row of every partition
agrees on it.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import counted_or_zero, is_counted, truncated_label
from pulsekit.sources.libsvm import format_value
from pulsekit.survey import HASHED_WIDTH, LABEL


def labeled_arrays(df: DataFrame, features: list[str], keep: list[str], label: str = LABEL) -> DataFrame:
    """``keep..., label, num_features, slots, values`` for rows with a 0/1 label.

    The label is truncated toward zero and rows whose label is missing or not
    0 or 1 are left out.  Only values above 0 and not NaN are listed; others
    keep their slot empty.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("s"), F.col(c).alias("v")) for i, c in enumerate(features)])
    kept = F.filter(entries, lambda e: is_counted(e["v"]))
    return df.select(
        *keep, truncated_label(label).alias("label"),
        F.lit(len(features)).cast("int").alias("num_features"),
        F.transform(kept, lambda e: e["s"]).cast("array<int>").alias("slots"),
        F.transform(kept, lambda e: e["v"]).alias("values"),
    ).where(F.col("label").isNotNull())


def libsvm_lines(df: DataFrame, features: list[str], keep: list[str], label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """LibSVM lines of rows with a 0/1 label, and the quarantined rows.

    Returns ``(lines, quarantine)``: ``keep..., line`` and ``keep..., reason``.
    """
    y = truncated_label(label)
    terms = [
        F.when(is_counted(c), F.concat(F.lit(f" {i + 1}:"), format_value(F.col(c))))
        for i, c in enumerate(features)
    ]
    line = F.concat(format_value(y), F.concat_ws("", *terms))
    lines = df.where(y.isNotNull()).select(*keep, line.alias("line"))
    reason = F.when(F.col(label).isNull() | F.isnan(label), F.lit("missing_label")).otherwise(F.lit("non_binary_label"))
    quarantine = df.where(y.isNull()).select(*keep, reason.alias("reason"))
    return lines, quarantine


def hashed_slots(spark: SparkSession, columns: list[str], width: int = HASHED_WIDTH) -> dict[str, int]:
    """Slot of each numeric column in a ``FeatureHasher`` vector, read from the hasher.

    A one-row frame with a distinct non-zero value per column is hashed, and
    each value's position gives that column's slot.
    """
    probe = spark.createDataFrame([tuple(float(i + 1) for i in range(len(columns)))], columns)
    vec = FeatureHasher(inputCols=columns, outputCol="h", numFeatures=width).transform(probe).first()["h"]
    by_value = {float(v): int(i) for i, v in zip(vec.indices, vec.values)}
    return {c: by_value[float(i + 1)] for i, c in enumerate(columns)}


def hashed_arrays(df: DataFrame, slots: dict[str, int], keep: list[str], width: int = HASHED_WIDTH) -> DataFrame:
    """Hashed numeric vector as ``slots``/``values`` arrays, slots ascending.

    A column's stored value is its entry; null and 0 give no entry, NaN and
    negatives are listed as they are.
    """
    order = sorted(slots.items(), key=lambda kv: kv[1])
    entries = F.array(*[F.struct(F.lit(s).alias("s"), F.col(c).alias("v")) for c, s in order])
    kept = F.filter(entries, lambda e: e["v"].isNotNull() & (F.isnan(e["v"]) | (e["v"] != 0.0)))
    return df.select(
        *keep, F.col(LABEL).alias("label"), F.lit(width).cast("int").alias("num_features"),
        F.transform(kept, lambda e: e["s"]).cast("array<int>").alias("slots"),
        F.transform(kept, lambda e: e["v"]).alias("values"),
    )


def assemble_counted(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Add an ML vector of the counted feature values (others become 0)."""
    prepared = df.select("*", *[counted_or_zero(c).alias(f"_x{i}") for i, c in enumerate(features)])
    assembler = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol=out)
    return assembler.transform(prepared).drop(*[f"_x{i}" for i in range(len(features))])
