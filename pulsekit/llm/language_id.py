"""Predict languages with sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed character 1- to 3-grams.  Document
frequencies cover every training text.  The weights are fitted on a sample drawn
from each language by itself, one row at a time, with follow-the-regularised-leader
steps; elastic-net penalties keep most of them at zero.  The languages share
``TRAINING_ROWS`` rows evenly, but each may have ``LEAST_ROWS``, so every language
of the training rows is learned, and one with fewer rows gives all it has.  Rows of
rare languages are learned from repeatedly, up to ``REPEATS`` times.  A temperature
fitted on rows held back from the sample then turns the model's scores into
probabilities, for languages as common as in the sample.

Rules: a text without letters, or a null text, is ``und`` with score 0; so is
every text when there is nothing to learn from.  Ties go to the language that
sorts first.  Long texts are read whole.  Input columns named like an added one
are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.arrow_text import add_text_columns, text_chunks
from pulsekit.llm.folds import in_fold
from pulsekit.sources.tables import read_table

TRAINING_ROWS = 5_000
LEAST_ROWS = 200
REPEATS = 20
FEATURES = 1 << 14
UNKNOWN = "und"


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed character 1-, 2- and 3-gram occurs in a text."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(FEATURES, dtype=np.int64)
    grams = np.zeros(len(points), dtype=np.uint32)
    for size in (1, 2, 3):
        grams = grams[: len(points) - size + 1] * np.uint32(0x01000193) + points[size - 1 :] + np.uint32(size)
        counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=FEATURES)
    return counts


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Number of texts that hold each n-gram, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for chunk in text_chunks(batches, "text"):
            for text in chunk.column("text").to_pylist():
                held += gram_counts(text or "") > 0
                rows += 1
        if rows:
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int32()), pa.array([rows, *held[at]], pa.int64())], names=["gram", "n"])

    sums = texts.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n")).toArrow()
    found = dict(zip(sums[0].to_pylist(), sums[1].to_pylist()))
    rows = found.pop(-1, 0)
    held = np.zeros(FEATURES)
    held[list(found)] = list(found.values())
    return held, rows


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams of a text and their weighed counts, scaled to length 1."""
        values = (1 + np.log(counts)) * self.idf[at]
        return at, values / np.sqrt(values @ values)

    def logits(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at, values = self.vector(at, counts)
        return values @ self.weights[at]

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        chances = softmax(self.logits(at, counts[at]) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_ftrl(
    model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
    epochs: int = 2, rate: float = 0.5, l1: float = 0.02, l2: float = 0.01,
) -> None:
    """Follow-the-regularised-leader (proximal) steps over the rows, one at a time."""
    shape = (FEATURES, len(model.languages))
    lead, squares = np.zeros(shape), np.zeros(shape)
    for _ in range(epochs):
        for row, label in zip(rows, labels):
            at, values = model.vector(*row)
            z, n = lead[at], squares[at]
            weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))
            error = softmax(values @ weights)
            error[label] -= 1.0
            slope = values[:, None] * error
            lead[at] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / rate * weights
            squares[at] += slope**2
    model.weights = np.where(
        np.abs(lead) <= l1, 0.0, (np.sign(lead) * l1 - lead) / ((1.0 + np.sqrt(squares)) / rate + l2)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which held-back rows are likeliest."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.02, 10, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in options]
    return float(options[int(np.argmin(losses))])


def train_language_model(texts: DataFrame, max_rows: int = TRAINING_ROWS, seed: int = 5) -> LanguageModel:
    """Fit on rows of (text, lang) whose lang is not null."""
    labelled = texts.filter("lang is not null and text is not null").select("text", "lang")
    held, total = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + held)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            counts = [gram_counts(t) for t in chunk.column("text").to_pylist()]
            at = [np.flatnonzero(c) for c in counts]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("lang"), pa.array(at, pa.list_(pa.int32())), pa.array([c[i] for c, i in zip(counts, at)], pa.list_(pa.int32()))],
                names=["lang", "grams", "n"],
            )

    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    most = max(LEAST_ROWS, max_rows // max(len(sizes), 1))
    shares = {lang: min(1.0, most / size) for lang, size in sizes.items()}
    sample = labelled.sampleBy("lang", shares, seed).mapInArrow(features, "lang string, grams array<int>, n array<int>").toArrow()
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    model = LanguageModel(languages, idf, np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    rows = [(at.values.to_numpy(), n.values.to_numpy()) for at, n in zip(sample["grams"], sample["n"])]
    number = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([number[x] for x in names])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    back, learn = [], []
    for label in range(len(languages)):
        own = order[labels[order] == label]
        # Fewer than five rows are all learned from.
        held_back = len(own) // 5
        back.append(own[:held_back])
        learn.append(np.tile(own[held_back:], min(REPEATS, max(1, most // len(own)))))
    back, learn = np.concatenate(back), rng.permutation(np.concatenate(learn))
    fit_ftrl(model, [rows[i] for i in learn], labels[learn])
    model.temperature = fit_temperature(np.array([model.logits(*rows[i]) for i in back]), labels[back])
    return model


def predict_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add lang_pred and score, the probability of that language."""
    return add_text_columns(
        docs, "lang_pred string, score double", lambda texts: [list(x) for x in zip(*map(model.predict, texts))], text_col, keep
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 5, 0)
    model = train_language_model(docs.filter(~held_out))
    return predict_languages(docs.withColumn("held_out", held_out), model, keep=["doc_id", "held_out"])
