"""Survey record resolution: copies, current versions and the cohort.

Respondents may be delivered several times: exact re-delivered copies share
``(respondent_id, record_version)``, and corrections carry a higher version.
Each resolution here is a single aggregation keyed by ``respondent_id`` whose
partial (map-side) phase collapses copies before the shuffle, so a respondent
or site holding a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly
from pulsekit.survey import COHORT_FLAG, KEY

VERSION = "record_version"


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order..., rest...))``: the struct compares field
    by field, so the winner is the greatest order tuple, and the remaining
    columns come along unchanged.  Rows tied on ``order`` must be identical.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*order, *rest)).alias("_winner")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_winner.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def dedupe_exact(respondents: DataFrame) -> DataFrame:
    """Drop re-delivered copies: one row per ``(respondent_id, record_version)``.

    Rows equal in these two columns are copies, so keeping any one of them
    keeps the record unchanged.
    """
    return respondents.dropDuplicates([KEY, VERSION])


def current_records(respondents: DataFrame) -> DataFrame:
    """Each respondent's current record: the row with the greatest version.

    Load order does not matter: a version-1 row loaded after version 2 still
    loses.  Select only the columns a job needs before calling this, so the
    Parquet scan reads no more than that.
    """
    return latest_by(respondents, [KEY], [VERSION])


def cohort(records: DataFrame, flag: str = COHORT_FLAG) -> DataFrame:
    """Records whose cohort flag is exactly 1; null, NaN, 0 and codes drop out."""
    return records.where(exactly(flag, 1.0))


def current_cohort(respondents: DataFrame, columns: list[str]) -> DataFrame:
    """The current records' cohort, projected to ``columns`` (key and flag kept)."""
    needed = [KEY, VERSION] + [c for c in columns if c not in (KEY, VERSION)]
    if COHORT_FLAG not in needed:
        needed.append(COHORT_FLAG)
    current = current_records(respondents.select(*needed))
    return cohort(current).select(KEY, *[c for c in columns if c != KEY])


def merge_current(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge new deliveries into a current-records table.

    New respondents are inserted, a higher version replaces a lower one and a
    lower version never replaces a higher one: the result is the current
    record of the union, resolved by one keyed aggregation.
    """
    return current_records(existing.unionByName(deliveries.select(*existing.columns)))
