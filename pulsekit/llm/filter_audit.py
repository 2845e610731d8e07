"""Audit how corpus filters overlap, for every order in which they could run.

A document becomes a 32-bit truth table: bit ``s`` of its survival word is set
if it survives when exactly the filters of subset ``s`` run.  Adding the words up
bit by bit therefore counts the survivors of all 32 subsets at once.  The sums
are carry-save: three words of one weight become a word of sums and a word of
carries of twice the weight, so each step handles 32 counts.  What any filter
removes at any place of any order is a difference of two such counts.

Filters: A too few words, B too few distinct words, C too many capitals, D a
symbol of a markup or code residue, E a copy of a document with a smaller id.

Rules: a null text is empty and a null source is the part ""; a document without
labels counts as neither good nor toxic, one with several label rows as either if
any of them says so; among rows that share text and id none is a copy of the
other, and rows without an id come after all others; an empty table gives an empty
result.  Only the named columns are read, so others may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.components import written
from pulsekit.llm.source_mixing import WORD
from pulsekit.sources.tables import read_table

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Survival word of each set of failed filters.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], dtype=np.uint32)


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: whether a text fails the filters A to D."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    failed = [
        n_words < 50,
        100 * n_distinct < 65 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(x, 1 << i).otherwise(0) for i, x in enumerate(failed)), F.lit(0))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic) for every document; ``fails`` has a bit per filter."""
    text = F.coalesce("text", F.lit(""))
    judged = written(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
            "doc_id", "part", text_failures(F.col("text")).alias("fails"), F.unhex(F.sha2("text", 256)).alias("digest")
        ),
        "judged-documents",
    )
    # The first document of each text is found by its id, so a text with very many copies gathers nowhere.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("digest") == F.col("first_digest"))
    copy = F.when(F.col("first_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    no = F.lit(False)
    return (
        judged.join(firsts, is_first, "left")
        .join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
        .select("part", (F.col("fails") + copy).alias("fails"), F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    )


def positional_counts(words: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """How many words of each group have each bit set, as an array (group, bit)."""
    totals = np.zeros((n_groups, 32), dtype=np.int64)
    bits = np.arange(32, dtype=np.uint32)
    weight = 1
    while len(words):
        carries = [(words[:0], groups[:0])]
        while True:
            order = np.argsort(groups, kind="stable")
            words, groups = words[order], groups[order]
            sizes = np.bincount(groups, minlength=n_groups)
            place = np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]
            added = place < (sizes // 3 * 3)[groups]
            if not added.any():
                break
            a, b, c = words[added].reshape(-1, 3).T
            own = groups[added][::3]
            carries.append((a & b | (a ^ b) & c, own))
            words, groups = np.concatenate([a ^ b ^ c, words[~added]]), np.concatenate([own, groups[~added]])
        # At most two words of a group are left at this weight.
        np.add.at(totals, groups, (words[:, None] >> bits & 1).astype(np.int64) * weight)
        words, groups = (np.concatenate(x) for x in zip(*carries))
        weight *= 2
    return totals


def count_survivors(judged: DataFrame) -> DataFrame:
    """(part, subset, kept, good, toxic): documents that survive each subset of filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = batch.column("part").dictionary_encode()
            part = parts.indices.to_numpy(zero_copy_only=False)
            words = SURVIVAL[batch.column("fails").to_numpy(zero_copy_only=False)]
            n = len(parts.dictionary)
            counts = [positional_counts(words, part, n)]
            for label in ("good", "toxic"):
                own = batch.column(label).to_numpy(zero_copy_only=False)
                counts.append(positional_counts(words[own], part[own], n))
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(np.repeat(np.arange(n), SUBSETS))), pa.array(np.tile(np.arange(SUBSETS, dtype=np.int32), n)),
                 *[pa.array(x.ravel()) for x in counts]],
                names=["part", "subset", "kept", "good", "toxic"],
            )

    rows = judged.mapInArrow(run, "part string, subset int, kept long, good long, toxic long")
    return rows.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("kept", "good", "toxic")])


def order_report(survivors: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders, from the survivors of every subset."""
    by_part = survivors.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("s"))

    def left(subset: Column | int, what: str = "kept") -> Column:
        return F.get("s", F.lit(subset) if isinstance(subset, int) else subset)[what]

    def removed_in_all_orders(bit: int) -> Column:
        """A subset comes right before the filter in |subset|! * (others)! orders."""
        others = [s for s in range(SUBSETS) if not s & bit]
        orders = [math.factorial(s.bit_count()) * math.factorial(len(FILTERS) - 1 - s.bit_count()) for s in others]
        return sum((n * (left(s) - left(s | bit)) for s, n in zip(others, orders)), F.lit(0))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))

    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    before, own = F.col("before"), F.col("own")
    removed = left(before) - left(before + own)
    return (
        by_part.withColumn("shares", F.array(*[removed_in_all_orders(1 << i) for i in range(len(FILTERS))]))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("before", bits(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
        .withColumn("own", bits(F.substring("filter_order", F.col("step"), F.lit(1))))
        .select(
            "part", "filter_order", "step",
            left(before + own).alias("kept"),
            removed.alias("removed"),
            (left(0) - left(own) - removed).alias("redundant"),
            (left(SUBSETS - 1 - own) - left(SUBSETS - 1)).alias("unique_fails"),
            (left(before, "good") - left(before + own, "good")).alias("good_lost"),
            (left(before, "toxic") - left(before + own, "toxic")).alias("toxic_lost"),
            F.get("shares", F.log2(own).cast("int")).alias("shapley"),
        )
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, filter order and step, with what the step keeps, removes and costs."""
    return order_report(count_survivors(judge_documents(docs, labels)))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit over all documents, with their quality and toxicity labels."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
