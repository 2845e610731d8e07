"""Column expressions for the survey's value rules.

All helpers return ``pyspark.sql.Column`` objects, so they run inside
whole-stage code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as delivered in text: optional sign, digits with an
# optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A whole number as text: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

NAN = float("nan")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: str | Column) -> Column:
    """True when the text is a decimal number."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_payload_value(c: str | Column) -> Column:
    """Typed value of a JSON payload field read as text.

    A JSON number or a decimal text gives its value, the text ``NaN`` gives
    NaN, and a missing field, JSON null or any other text gives null.
    """
    t = _col(c)
    return (
        F.when(t == "NaN", F.lit(NAN))
        .when(is_decimal_text(t), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    v = _col(c)
    return v.isNotNull() & ~F.isnan(v)


def is_counted(c: str | Column) -> Column:
    """True when a feature value is encoded: above 0 and not NaN.

    Spark orders NaN above every number, so the NaN test is needed.
    """
    v = _col(c)
    return (v > 0) & ~F.isnan(v)


def counted_or_zero(c: str | Column) -> Column:
    """The feature value when it is encoded, else 0.0 (null, NaN, 0, negative)."""
    v = _col(c)
    return F.when(is_counted(v), v).otherwise(F.lit(0.0))


def exactly(c: str | Column, value: float) -> Column:
    """Null-safe test that a double equals ``value`` (null and NaN give false)."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def is_binary_label(c: str | Column) -> Column:
    """True when the label is exactly 0 or exactly 1."""
    v = _col(c)
    return exactly(v, 0.0) | exactly(v, 1.0)


def truncated_label(c: str | Column) -> Column:
    """The label truncated toward zero when that gives 0 or 1, else null."""
    v = _col(c)
    t = F.when(is_present(v), v.try_cast("bigint"))
    return F.when(t.isin(0, 1), t.cast("double"))


def label_status(c: str | Column) -> Column:
    """``'0'``, ``'1'``, ``'missing'`` (null or NaN) or ``'invalid'``."""
    v = _col(c)
    return (
        F.when(~is_present(v), F.lit("missing"))
        .when(v == 0.0, F.lit("0"))
        .when(v == 1.0, F.lit("1"))
        .otherwise(F.lit("invalid"))
    )


def split_unit(seed: int, *keys: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on the seed and the keys.

    It is the first 32 bits of ``md5('<seed>:<key>:...')``, so a record's draw
    survives reruns, repartitioning and added rows, and the same rule can be
    written in any SQL engine with an md5 function.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[_col(k).cast("string") for k in keys])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
