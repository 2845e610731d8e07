"""Mix document sources to target weights by capped water-filling.

Every source gets a share of the mix proportional to its weight, but never more
than ``max_epochs`` times its own size.  What a capped source cannot use is
shared again among the others by weight, until no source is above its cap.
Documents are then repeated: as many whole times as their source's ratio of
target to size allows, and once more for the documents that come first in a
seeded order, up to the remaining part of the target.

Everything here is DataFrame and SQL functions.  The only rows that meet in one
task are per-source sums and each source's ``SAMPLE_STEPS`` partial sums.

Rules: a null text has size 0; the null source is a source like any other;
sources without words get target 0; documents repeat or stay out as whole rows;
equal rows share their place in the seeded order; an empty table gives an empty
result.  Input columns named like an added one are replaced.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.llm.components import written
from pulsekit.session import lookup_join
from pulsekit.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Steps of a source's seeded order; the fractional repetition ends at one of them.
SAMPLE_STEPS = 4096


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight).

    Sources in order of cap per weight fill up first.  With those before a
    source at their caps, the rest of the total over the remaining weight is
    the level; the first source whose own cap lies above it fixes the level of
    all that follow.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("__cap") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * min(1.0, max_epochs) - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("__cap", cap)
        .withColumn("__level", left / F.sum("weight").over(after))
        .withColumn("__open", F.col("__level") * F.col("weight") <= F.col("__cap"))
        .withColumn(
            "__fixed",
            F.min(F.when(F.col("__open"), F.struct(F.col("__cap") / F.col("weight"), "source", "__level"))).over(everything)["__level"],
        )
        .withColumn("target", F.least("__cap", F.col("__fixed") * F.col("weight")))
        .drop("__cap", "__level", "__open", "__fixed")
    )


def measure(docs: DataFrame, seed: int = 17, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Add each document's ``size`` in words and its ``place`` in the seeded order."""
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(SAMPLE_STEPS))
    return docs.drop("size", "place").select("*", word_count(text_col).alias("size"), place.alias("place"))


def mix_sources(measured: DataFrame, weights: list[float], max_epochs: float = 3.0, source_col: str = "source") -> DataFrame:
    """Add source_size, target and copies (how often the mix holds the row) to measured rows.

    ``weights`` are dealt to the sources in code-point order, null last, and
    start over when there are more sources than weights.
    """
    measured = measured.drop("source_size", "target", "copies")
    steps = measured.groupBy(F.col(source_col).alias("source"), "place").agg(F.sum("size").alias("words"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = water_fill(
        steps.groupBy("source").agg(F.sum("words").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))),
        max_epochs,
    ).withColumn("epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))

    # Whole repetitions, and the last step of the seeded order that still gets one more:
    # the one whose running total lies nearest to the remaining part of the target.
    running = F.sum("words").over(Window.partitionBy("source").orderBy("place"))
    rest = F.col("target") - F.floor("epochs") * F.col("source_size")
    lasts = (
        steps.select(F.col("source").alias("s"), "place", running.alias("total"))
        .join(sources, F.col("s").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", F.floor("epochs").alias("whole"))
        .agg(F.min(F.struct(F.abs(F.col("total") - rest), F.col("place"))).alias("best"), F.first(rest).alias("rest"))
        .select(
            F.col("source").alias("__source"), "source_size", "target", F.col("whole").alias("__whole"),
            F.when(F.col("best.col1") < F.col("rest"), F.col("best.place")).otherwise(-1).alias("__last"),
        )
    )
    copies = F.col("__whole") + F.when(F.col("place") <= F.col("__last"), 1).otherwise(0)
    # One row per source; the documents stay where they are if that is a small table.
    lasts = written(lasts, "source-targets")
    return (
        lookup_join(measured, lasts, F.col(source_col).eqNullSafe(F.col("__source")))
        .withColumn("copies", copies.cast("long"))
        .drop("__source", "__whole", "__last")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its ``copies`` say."""
    often = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))).otherwise(F.array().cast("array<bigint>"))
    return mixed.withColumn("__copy", F.explode(often)).drop("__copy", "size", "place", "source_size", "target", "copies")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the words that a 5:2:1 mix of at most three epochs takes of each."""
    docs = measure(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    # Both uses of the sizes read this narrow copy, so words are counted once.
    sizes = docs.select("doc_id", "source", "size", "place").persist(StorageLevel.MEMORY_AND_DISK)
    return mix_sources(sizes, [5, 2, 1], max_epochs=3.0).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
