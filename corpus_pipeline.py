"""Prepare a document corpus for training a language model.

Stages run in order, each over all that the one before kept: toxic documents go,
near duplicates shrink to one document each, personal data is blanked out,
sources are mixed to target weights, and the result is encoded as token ids.
Every stage's result is written as Parquet and read again, so a lost executor or
a restart costs one stage at most.

Null, empty and blank texts are equal texts, so one document of them is left; a mix
counts words, so it may hold that one any whole number of times, or not at all.
Repeated rows are near duplicates.  The null source is a source like any other.
An empty table gives an empty result.  Stages but the last keep the columns of
documents as they are, extra ones too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.personal_data import find_personal_data, redact
from pulsekit.llm.sim_hash import drop_near_duplicates
from pulsekit.llm.source_mixing import measure, mix_sources, repeat_rows
from pulsekit.llm.toxicity import score_toxicity, train_toxicity_model
from pulsekit.llm.word_bpe import encode_texts
from pulsekit.session import lookup_join, written
from pulsekit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that neither a label nor the classifier calls toxic."""
    labels = read_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels)
    # A million ids are a few megabytes, so texts seldom have to move for this.
    unmarked = lookup_join(docs, labels.filter("toxic = 1").select("doc_id").distinct(), "doc_id", "left_anti", max_rows=1_000_000)
    return score_toxicity(unmarked, model).filter("predicted = 0").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def blank_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = redact(find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn, at most three epochs each."""
    return repeat_rows(mix_sources(measure(docs), [5, 2, 1], max_epochs=3.0)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(docs, vocabulary)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("personal data", blank_personal_data),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
