"""LibSVM text: parsing exported lines and writing exports.

A LibSVM line is ``label index:value ...`` with 1-based, strictly ascending
indices.  Parsing splits and validates with higher-order array functions, so a
file of any size is judged line by line on the executors; a folder's part
files are all read, and nothing depends on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import DECIMAL_PATTERN

# Width of each export kind, named by the folder under ``exports/``.
EXPORT_WIDTHS = {"all_features": 21, "diseases": 2}

_NUMBER = DECIMAL_PATTERN.strip("^$")
# A whole LibSVM line: a numeric label, then space-separated index:value tokens.
_LINE_PATTERN = f"^{_NUMBER}( +[0-9]+:{_NUMBER})*$"


def export_of(file_name: Column) -> Column:
    """The export kind: the path segment after ``exports/``."""
    return F.regexp_extract(file_name, r"(^|/)exports/([^/]+)/", 2)


def width_of(export: Column, widths: dict[str, int] = EXPORT_WIDTHS) -> Column:
    out = F.lit(None).cast("int")
    for name, width in widths.items():
        out = F.when(export == name, F.lit(width)).otherwise(out)
    return out


def judge_lines(lines: DataFrame, width: Column) -> DataFrame:
    """Add ``blank``, ``reason`` (null when valid), ``label``, ``idx`` and ``vals``.

    One regular expression checks the whole line's shape (a numeric label,
    then ``index:value`` tokens separated by spaces); indices and values are
    then pulled out with ``regexp_extract_all`` and cast as whole arrays, and
    range and order are checked with array functions -- no per-entry lambda.
    """
    text = F.trim(F.col("line"), F.lit(" \t\n\x0b\f\r"))
    idx = F.regexp_extract_all(text, F.lit(" +([0-9]+):"), 1).try_cast("array<int>")
    vals = F.regexp_extract_all(text, F.lit(":([^ ]+)"), 1).try_cast("array<double>")
    df = lines.select("*", width.alias("_w"), text.alias("_t"), idx.alias("idx"), vals.alias("vals"))
    i = F.col("idx")
    reason = (
        F.when(F.col("_w").isNull(), F.lit("unknown_export"))
        .when(~F.col("_t").rlike(_LINE_PATTERN), F.lit("format"))
        .when(i.isNull() | F.exists(i, lambda x: x.isNull()), F.lit("index_range"))
        .when((F.array_min(i) < 1) | (F.array_max(i) > F.col("_w")), F.lit("index_range"))
        .when(i != F.array_sort(F.array_distinct(i)), F.lit("index_order"))
    )
    return df.select(
        *lines.columns,
        (F.col("_t") == "").alias("blank"),
        F.when(F.col("_t") != "", reason).alias("reason"),
        F.regexp_extract(F.col("_t"), "^([^ ]+)", 1).try_cast("double").alias("label"),
        "idx", "vals",
        F.col("_w").alias("num_features"),
    )


def judge_export_lines(libsvm_lines: DataFrame) -> DataFrame:
    """``judge_lines`` with the export each file belongs to and its width."""
    export = export_of(F.col("file_name"))
    return judge_lines(libsvm_lines.withColumn("export", export), width_of(export))


def parse_export_lines(libsvm_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines as labeled sparse vectors, and quarantined lines with a reason.

    A job that needs both should persist ``judge_export_lines`` and split it, so
    lines are parsed once.
    """
    return split_judged(judge_export_lines(libsvm_lines))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judged lines as vectors and quarantine.

    Valid rows: ``file_name, line_no, export, label, num_features, slots, values``
    with 0-based slots of the non-zero entries, ascending.  Blank lines are
    skipped; other invalid lines go to the quarantine frame.
    """
    kept = F.filter(F.arrays_zip(F.col("idx").alias("i"), F.col("vals").alias("v")), lambda e: e["v"] != 0.0)
    valid = judged.where(~F.col("blank") & F.col("reason").isNull()).select(
        "file_name", "line_no", "export", "label", F.col("num_features").cast("int").alias("num_features"),
        F.transform(kept, lambda e: e["i"] - 1).alias("slots"),
        F.transform(kept, lambda e: e["v"]).alias("values"),
    )
    quarantine = judged.where(~F.col("blank") & F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return valid, quarantine


def line_audit(libsvm_lines: DataFrame) -> DataFrame:
    """Per file: blank, invalid and valid lines, largest index, zeros, non-binary labels."""
    judged = judge_export_lines(libsvm_lines)
    valid = ~F.col("blank") & F.col("reason").isNull()

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return judged.groupBy("file_name").agg(
        F.first("export").alias("export"),
        F.count(F.lit(1)).alias("lines"),
        cnt(F.col("blank")).alias("blank_lines"),
        cnt(~F.col("blank") & F.col("reason").isNotNull()).alias("invalid_lines"),
        cnt(valid).alias("valid_lines"),
        F.max(F.when(valid, F.array_max("idx"))).cast("int").alias("max_index"),
        F.sum(F.when(valid, F.size("vals") - F.size(F.array_remove("vals", 0.0))).otherwise(0)).cast("long").alias("zero_entries"),
        cnt(valid & ~F.col("label").isin(0.0, 1.0)).alias("non_binary_labels"),
    )


def sparse_to_dense(slots: Column, values: Column, width: int) -> Column:
    """A dense ``array<double>`` of ``width`` from 0-based slots and values.

    One positional lookup per slot (``array_position`` then ``element_at``),
    which stays in generated code; meant for the narrow export layouts.
    """
    return F.array(*[
        F.when(F.array_contains(slots, F.lit(i)), F.element_at(values, F.array_position(slots, F.lit(i)).cast("int")))
        .otherwise(F.lit(0.0))
        for i in range(width)
    ])


def format_value(v: Column) -> Column:
    """Shortest round-trip decimal text of a double, e.g. ``27.0`` or ``0.0005``, without exponents."""
    text = v.cast("string")
    # The text with an exponent has one digit before its point; moving the point keeps every digit.
    digits = F.translate(F.substring_index(text, "E", 1), "-.", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), F.rtrim(digits, F.lit("0")))
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.substring(padded, power + 2, F.length(padded)))
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    return F.when(text.contains("E"), plain).otherwise(text)
