"""LibSVM export: keyed lines, text part files, quarantine and feature metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators import encode
from pulsekit.session import staged_folder
from pulsekit.sources.model_store import save_feature_names
from pulsekit.survey import KEY


def write_libsvm_export(spark: SparkSession, rows: DataFrame, features: list[str], out_dir: str,
                        overwrite: bool = False, part_column: str | None = None) -> DataFrame:
    """Encode ``rows`` and write the export folder; return the keyed lines.

    Layout under ``out_dir``: ``lines/`` (Parquet ``respondent_id, line``),
    ``libsvm/`` text part files (split into ``libsvm/<part>/`` folders when
    ``part_column`` is given), ``quarantine/`` rows with a missing or
    non-binary label, and ``features/`` with the feature names and width.
    An existing folder is refused unless ``overwrite`` is set.
    """
    keep = [KEY] + ([part_column] if part_column else [])
    lines, quarantine = encode.libsvm_lines(rows, features, keep)
    with staged_folder(spark, out_dir, overwrite) as stage:
        lines.write.parquet(f"{stage}/lines")
        quarantine.write.parquet(f"{stage}/quarantine")
        written = spark.read.parquet(f"{stage}/lines")
        if part_column:
            written.select(part_column, "line").write.partitionBy(part_column).text(f"{stage}/libsvm")
        else:
            written.select("line").write.text(f"{stage}/libsvm")
        save_feature_names(spark, stage, features)
    return spark.read.parquet(f"{out_dir}/lines").select(KEY, "line")
