"""Judge URLs by host and path rules with a sort-merge range join.

A host is keyed by its labels in reverse (``www.example.com`` becomes
``com.example.www.``), so a rule's host and all subdomains of it are one
interval of keys.  Spark deals URLs and rules into key ranges and sorts each by
key; a sweep then reads a range batch by batch and carries along the stack of the
rules whose intervals are open, which always nest.  So no task holds its URLs,
only the open rules.  Of those whose path the URL's path starts with, the
longest rule text wins.

The ranges come from a seeded sample of the keys, as in any range partitioning.
Their number and the sample grow with the square root of the number of URLs.  A key
ends with the path and a hash of the row, so a host or a single URL that makes up
much of the table is spread over many ranges; a rule goes to every range its
interval touches.

Rules: the host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or
the end, A-Z lower-cased; the path runs from there to ``?``, ``#`` or the end.
A null URL or one without ``://`` has both empty and fits no rule, and URLs
that fit no rule get the default verdict.  Repeated rules count once, and of
two rules with equal text the one with the smaller verdict applies.  Repeated
URLs are judged each.  Input columns named like an added one are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pulsekit.sources.tables import read_table

# A range holds about this many times the square root of the number of URLs.
RANGE_SIZE = 10
SAMPLED_PER_RANGE = 20
# Above every character of a key, so "prefix + LAST" ends the interval of a prefix.
LAST = "\U0010ffff"


def url_host(url: str | Column) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str | Column) -> Column:
    """Labels in reverse, each followed by a character below all that hosts hold."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


class OpenRules:
    """The host prefixes open at the current key, outermost first, each with its rules by path."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]], set[int]]] = []

    def close_before(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, prefix: str, path: str, rule: str, verdict: str) -> None:
        self.close_before(prefix)
        if not self.stack or self.stack[-1][0] != prefix:
            self.stack.append((prefix, {}, set()))
        _, by_path, lengths = self.stack[-1]
        by_path[path] = (rule, verdict)
        lengths.add(len(path))

    def deciding(self, key: str, path: str) -> tuple[str | None, str | None]:
        self.close_before(key)
        fits = [by_path[path[:n]] for _, by_path, lengths in self.stack for n in lengths if path[:n] in by_path]
        return min(fits, key=lambda fit: (-len(fit[0]), fit), default=(None, None))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url", range_size: int = RANGE_SIZE) -> DataFrame:
    """Add host, path, rule and verdict.  ``rules`` has host, path and verdict columns."""
    kept = pages.drop("host", "path", "rule", "verdict")
    salt = F.hex(F.xxhash64(F.monotonically_increasing_id()))
    urls = kept.select("*", url_host(url_col).alias("host"), url_path(url_col).alias("path")).withColumn(
        "__key", F.concat(host_key("host"), F.lit("\x00"), "path", F.lit("\x00"), salt)
    )
    rows = pages.count()
    ranges = math.ceil(math.sqrt(rows) / range_size)
    sample = urls.filter(F.rand(11) < SAMPLED_PER_RANGE * ranges / max(rows, 1)).select("__key").collect()
    keys = sorted(r[0] for r in sample)
    cuts = np.array([keys[i * len(keys) // ranges] for i in range(1, ranges)] if keys else [], dtype=object)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(dtype=object), side="right").astype("int32"))

    prefix = host_key("host")
    spread = (
        rules.groupBy("host", "path").agg(F.min("verdict").alias("__verdict"))
        .select(prefix.alias("__key"), F.col("path").alias("__path"), F.concat("host", "path").alias("__rule"), "__verdict")
        .withColumn("__range", F.explode(F.sequence(range_of("__key"), range_of(F.concat("__key", F.lit(LAST))))))
    )
    names = [*kept.columns, "host", "path"]
    schema = StructType([*[StructField(f.name, f.dataType) for f in urls.schema if f.name in names], StructField("rule", StringType()), StructField("verdict", StringType())])

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, open_rules = None, OpenRules()
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("__range", "__key", "path", "__path", "__rule", "__verdict")]
            found, urls_at = [], []
            for row, (own, key, path, rule_path, rule, verdict) in enumerate(zip(*columns)):
                if own != at:
                    at, open_rules = own, OpenRules()
                if rule is not None:
                    open_rules.add(key, rule_path, rule, verdict)
                else:
                    found.append(open_rules.deciding(key, path))
                    urls_at.append(row)
            judged = batch.select(names).take(pa.array(urls_at, pa.int64()))
            new = [pa.array([fit[i] for fit in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*judged.columns, *new], names=schema.names)

    # A rule's key is a prefix of the keys in its interval, so it comes before them.
    both = urls.withColumn("__range", range_of("__key")).unionByName(spread, allowMissingColumns=True)
    judged = both.repartition(max(ranges, 1), "__range").sortWithinPartitions("__range", "__key").mapInArrow(sweep, schema)
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


#: Top-level domains and language sections of the crawl to keep or leave out.
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the crawl rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "url")
