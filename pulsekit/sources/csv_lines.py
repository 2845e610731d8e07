"""Delivered CSV survey files, stored one physical line per row.

A file is identified by ``file_name``; line 1 is its header and column order
differs between files, so cells are read by header name.  Each file's header is
joined to its data lines (broadcast when the number of files is small and
proven so, a shuffle join with skew splitting otherwise).  Lines are then parsed a
batch at a time: Arrow splits all lines at once, the 23 cells that matter are
taken by position, and each distinct cell text is read once, however many cells
hold it.  One pass gives both the typed rows and the malformed lines.

Cell rules: one trailing carriage return is removed from every line and a
leading byte-order mark from the header; cells split on commas, are trimmed
and lose one pair of surrounding double quotes; empty or ``NA`` is null,
``nan`` in any case is NaN, a decimal number is its value, other text is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import DECIMAL_PATTERN, INTEGER_PATTERN, is_decimal_text
from pulsekit.operators.records import latest_by
from pulsekit.session import lookup_join
from pulsekit.survey import INDICATORS, KEY

# Columns read from a survey CSV file, matched case-sensitively by header name.
EXPECTED = [KEY, *INDICATORS]


def _expected_array() -> Column:
    return F.array(*[F.lit(c) for c in EXPECTED])


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r\\z", "")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, '^"(.*)"$', "$1")


def _cells(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda x: _unquote(F.trim(x)))


def headers(csv_lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: byte-order mark, clean names and where the expected columns stand."""
    raw = _strip_cr(F.col("line"))
    names = _cells(F.regexp_replace(raw, "^\\x{FEFF}", ""))
    return csv_lines.where(F.col("line_no") == 1).select(
        "file_name", raw.startswith("\ufeff").alias("has_bom"), names.alias("names"),
    ).select(
        "file_name", "has_bom", "names", F.size("names").alias("n_columns"),
        F.array(*[F.array_position("names", c).cast("int") for c in EXPECTED]).alias("positions"),
    )


def _with_headers(csv_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Non-blank data lines with columns of their file's header; a file that lacks line 1 has no columns."""
    lines = csv_lines.where((F.col("line_no") > 1) & ~F.col("line").isin("", "\r"))
    return lookup_join(lines, headers(csv_lines).select("file_name", *columns), "file_name", "left")


def _clean(cell: str) -> str:
    cell = cell.strip(" ")
    return cell[1:-1] if len(cell) > 1 and cell[0] == cell[-1] == '"' else cell


def _number(cell: str) -> float | None:
    if cell.lower() == "nan":
        return float("nan")
    return float(cell) if re.match(DECIMAL_PATTERN, cell) else None


def _whole(cell: str) -> int | None:
    value = int(cell) if re.match(INTEGER_PATTERN, cell) else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def _read(cells: pa.Array, kind: pa.DataType, read) -> pa.Array:
    """Each cell's value; every distinct text is read once."""
    texts = cells.dictionary_encode()
    values = pa.array([read(_clean(t)) for t in texts.dictionary.to_pylist()], kind)
    return values.take(texts.indices)


JUDGED = f"file_name string, line_no long, reason string, {KEY} long, " + ", ".join(f"`{c}` double" for c in INDICATORS)


def judge_lines(csv_lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed values and ``reason``, null if it is well-formed.

    A line is malformed if its cell count differs from the header's
    (``cell_count``) or its respondent_id is no integer (``respondent_id``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line = batch.column("line")
            line = pc.if_else(pc.ends_with(line, "\r"), pc.utf8_slice_codeunits(line, 0, -1), line)
            cells = pc.split_pattern(line, ",")
            starts = cells.offsets.to_numpy()[:-1].astype(np.int64)
            sizes = np.diff(cells.offsets.to_numpy())
            texts = cells.values
            good = sizes == pc.fill_null(batch.column("n_columns"), 0).to_numpy(zero_copy_only=False)
            # Position of each expected column; 0 where the file does not have it.
            empty = pa.scalar([0] * len(EXPECTED), batch.schema.field("positions").type)
            position = pc.fill_null(batch.column("positions"), empty).flatten().to_numpy().reshape(-1, len(EXPECTED))

            def column(i: int) -> pa.Array:
                there = good & (position[:, i] > 0)
                return texts.take(pa.array(starts + position[:, i] - 1, mask=~there))

            key = _read(column(0), pa.int64(), _whole)
            reason = pc.if_else(pa.array(~good), "cell_count", pc.if_else(key.is_null(), "respondent_id", pa.scalar(None, pa.string())))
            values = [_read(column(i), pa.float64(), _number) for i in range(1, len(EXPECTED))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_name"), batch.column("line_no"), reason, key, *values],
                names=["file_name", "line_no", "reason", *EXPECTED],
            )

    lines = _with_headers(csv_lines, ["n_columns", "positions"])
    return lines.select("file_name", "line_no", "line", "n_columns", "positions").mapInArrow(run, JUDGED)


def good_rows(judged: DataFrame) -> DataFrame:
    """``respondent_id, source_file, source_line`` and the 22 indicators of each well-formed line."""
    return judged.where("reason is null").select(
        KEY, F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), *INDICATORS
    )


def malformed_lines(judged: DataFrame) -> DataFrame:
    return judged.where("reason is not null").select("file_name", "line_no", "reason")


def parse_lines(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of every well-formed data line, and the malformed lines with their reason.

    A job that needs both should persist ``judge_lines`` and split it, so lines are parsed once.
    """
    judged = judge_lines(csv_lines)
    return good_rows(judged), malformed_lines(judged)


def resolve_respondents(rows: DataFrame) -> DataFrame:
    """One row per respondent: the last line by ``(source_file, source_line)`` wins."""
    return latest_by(rows, [KEY], ["source_file", "source_line"])


def survey_rows(csv_lines: DataFrame) -> DataFrame:
    """Typed survey rows of a set of CSV files, one per respondent."""
    rows, _ = parse_lines(csv_lines)
    return resolve_respondents(rows)


def _is_bad(name: Column, cell: Column) -> Column:
    general = ~((cell == "") | (cell == "NA") | (F.lower(cell) == "nan") | is_decimal_text(cell))
    return F.when(name == KEY, (cell != "") & ~cell.rlike(INTEGER_PATTERN)).otherwise(general)


def bad_cells(csv_lines: DataFrame) -> DataFrame:
    """Every cell of a well-formed line that is neither missing nor a number.

    Only cells of respondent_id and the 22 indicators are judged; respondent_id
    must be an integer.  Cells are filtered inside the array before exploding,
    so only bad cells become rows.
    """
    joined = _with_headers(csv_lines, ["names", "n_columns"]).withColumn("cells", _cells(_strip_cr(F.col("line"))))
    pairs = F.arrays_zip(F.col("names").alias("name"), F.col("cells").alias("cell"))
    bad = F.filter(pairs, lambda p: F.array_contains(_expected_array(), p["name"]) & _is_bad(p["name"], p["cell"]))
    return joined.where(F.size("cells") == F.col("n_columns")).select("file_name", "line_no", F.explode(bad).alias("b")).select(
        "file_name", "line_no", F.col("b.name").alias("column_name"), F.col("b.cell").alias("cell")
    )


def header_audit(csv_lines: DataFrame) -> DataFrame:
    """Per file: missing and extra header columns, BOM, data and malformed lines."""
    head = headers(csv_lines).drop("positions")
    # One more cell than commas.
    n_cells = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))) + 1
    counts = _with_headers(csv_lines, ["n_columns"]).groupBy("file_name").agg(
        F.count("*").alias("data_lines"), F.count(F.when(n_cells != F.coalesce("n_columns", F.lit(0)), 1)).alias("malformed_lines")
    )
    missing = F.array_sort(F.filter(_expected_array(), lambda x: ~F.array_contains("names", x)))
    extra = F.array_sort(F.array_distinct(F.filter("names", lambda x: ~F.array_contains(_expected_array(), x))))
    zero = F.lit(0).cast("long")
    # A file whose lines are all blank, or that lacks a header, has a row too.
    files = csv_lines.select("file_name").distinct().join(head, "file_name", "left").join(counts, "file_name", "left")
    return files.fillna({"n_columns": 0, "has_bom": False}).withColumn("names", F.coalesce("names", F.array())).select(
        "file_name", F.col("n_columns").cast("int").alias("n_columns"),
        missing.alias("missing_columns"), extra.alias("extra_columns"), "has_bom",
        F.coalesce("data_lines", zero).alias("data_lines"),
        F.coalesce("malformed_lines", zero).alias("malformed_lines"),
    )
