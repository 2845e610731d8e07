"""Score texts for toxicity with non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labelled; all other texts are unlabelled,
since most toxic texts carry no label.  The classifier is logistic regression on
the short byte sequences (grams) that the words of a text hold.  Its loss treats
the unlabelled sample as a mixture: the share of toxic texts in it (the class
prior) times the loss of the confirmed ones is taken off, and that corrected part
of the risk is never allowed below zero.

The fit uses bounded samples of ``SAMPLE_ROWS`` confirmed and as many unlabelled
texts.  Grams become features where they occur in the confirmed texts clearly more
often than in the unlabelled ones, up to ``MOST_FEATURES`` of them.  Both fit and
scores read whole texts in any script, also in those without spaces.

Rules: words are runs of letters, in lower case; null and empty texts get the
score of a text without any known gram; repeated texts get equal scores.  With
no confirmed text to learn from, every score is 0.  Input columns named like an
added one are replaced.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.arrow_text import Words, add_text_columns, gather_ragged, text_chunks
from pulsekit.llm.components import written
from pulsekit.llm.folds import bounded_sample, in_fold
from pulsekit.sources.tables import read_table

SAMPLE_ROWS = 4_000
SCORE_CUT = 0.7
HASH_BITS = 22
MOST_FEATURES = 1_024
# Bytes of a gram; the edges of a word count as one each.
GRAMS = (4, 6, 8)

# Text whose grams are listed at once while they are counted; each letter gives several.
COUNTED_BYTES = 1 << 18

#: Every ASCII character but the letters separates words; so do no bytes beyond ASCII.
NOT_LETTER = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])


class Grams:
    """The hashed grams of every distinct word of some texts."""

    def __init__(self, texts: list[str]):
        words = Words([t.lower().encode("utf-8", "surrogatepass") for t in texts], NOT_LETTER)
        self.text, (self.word, distinct) = words.text_of_word(), words.distinct()
        offsets = np.frombuffer(distinct.buffers()[1], dtype=np.int64)[: len(distinct) + 1] if len(distinct) else np.zeros(1, np.int64)
        lengths = np.diff(offsets) + 2
        ends = np.cumsum(lengths)
        # Each word between two line feeds.
        data = np.full(int(lengths.sum()) + max(GRAMS), 0x0A, dtype=np.uint64)
        data[gather_ragged(ends - lengths + 1, lengths - 2)] = np.frombuffer(distinct.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]]
        left = np.minimum(np.repeat(ends, lengths) - np.arange(len(data) - max(GRAMS)), max(GRAMS)).astype(np.int8)
        owner = np.repeat(np.arange(len(distinct), dtype=np.int32), lengths)
        code = np.zeros(len(left), dtype=np.uint64)
        found = []
        for size in range(1, max(GRAMS) + 1):
            code = code << np.uint64(8) | data[size - 1 : size - 1 + len(left)]
            if size in GRAMS:
                whole = left >= size
                hashed = (code[whole] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)
                found.append((owner[whole], hashed.astype(np.int32)))
        #: Word and slot of every gram, by word.
        self.owner, self.slot = (np.concatenate(x) for x in zip(*found))

    def by_text(self, number: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, occurrences) of every gram; ``number`` names the slots that are features, others have -1."""
        feature = self.slot if number is None else number[self.slot]
        order = np.flatnonzero(feature >= 0)
        order = order[np.argsort(self.owner[order], kind="stable")]
        sizes = np.bincount(self.owner[order], minlength=int(self.word.max(initial=-1)) + 1)
        starts = np.cumsum(sizes) - sizes
        has = sizes[self.word] > 0
        word, text = self.word[has], self.text[has]
        own = feature[order[gather_ragged(starts[word], sizes[word])]]
        both, often = np.unique(np.repeat(text, sizes[word]).astype(np.int64) << HASH_BITS | own, return_counts=True)
        return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1), often


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @functools.cached_property
    def numbers(self) -> np.ndarray:
        """The feature number of every slot, -1 if it is none; built where it is used, as it is large."""
        number = np.full(1 << HASH_BITS, -1, dtype=np.int16)
        number[self.features] = np.arange(len(self.features))
        return number

    def scores(self, texts: list[str]) -> np.ndarray:
        text, feature, often = Grams(texts).by_text(self.numbers)
        totals = np.bincount(text, weights=self.weights[feature] * np.log2(1 + often), minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(totals, -40, 40)))


def texts_per_slot(docs: DataFrame, text_col: str) -> np.ndarray:
    """In how many texts each slot's grams occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << HASH_BITS, dtype=np.int32)
        for chunk in text_chunks(batches, 0, COUNTED_BYTES):
            slots, texts = np.unique(Grams([t or "" for t in chunk.column(0).to_pylist()]).by_text()[1], return_counts=True)
            seen[slots] += texts.astype(np.int32)
        used = np.flatnonzero(seen)
        for start in range(0, len(used), 1 << 16):
            part = used[start : start + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(seen[part])], names=["slot", "texts"])

    sums = docs.select(text_col).mapInArrow(count, "slot int, texts int").groupBy("slot").agg(F.sum("texts").cast("int").alias("texts"))
    # Grams of one or two texts are never chosen, and most are such.
    table = sums.filter("texts > 2").toArrow()
    seen = np.zeros(1 << HASH_BITS, dtype=np.int32)
    seen[table["slot"].to_numpy()] = table["texts"].to_numpy()
    return seen


def telling_features(p: np.ndarray, n_confirmed: int, u: np.ndarray, n_others: int, prior: float) -> np.ndarray:
    """Slots whose rate in confirmed texts (p) lies clearly above that in the unlabelled ones (u)."""
    # Were it found in toxic texts alone, a feature would be 1 / prior times as frequent in them.
    # Counts are taken one standard deviation lower, so rare features need a clearer case.
    ratio = (np.maximum(p - np.sqrt(p), 0) / n_confirmed) / ((u + 0.5) / n_others)
    rank = np.where((p >= 3) & (ratio >= max(2.0, 0.4 / prior)), p, 0)
    best = np.argsort(-rank, kind="stable")[:MOST_FEATURES]
    return np.sort(best[rank[best] > 0])


def fit_positive_unlabelled(
    toxic: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of the two samples (Adam steps)."""
    width = toxic.shape[1]
    theta = np.zeros(width + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        # Single precision like the samples, or numpy would copy them to doubles at every step.
        weights = theta[:-1].astype(np.float32)
        p = 1 / (1 + np.exp(-np.clip((toxic @ weights).astype(np.float64) + theta[-1], -40, 40)))
        u = 1 / (1 + np.exp(-np.clip((mixed @ weights).astype(np.float64) + theta[-1], -40, 40)))
        # Loss of calling the clean part toxic: what the mixture has beyond its toxic share.
        clean_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        on_toxic, on_mixed = -prior * p / len(p), u / len(u)
        if clean_risk >= 0:
            on_toxic = on_toxic - prior * (1 - p) / len(p)
        else:  # step back from the overfitted part alone
            on_toxic, on_mixed = -on_toxic, -on_mixed
        slope = np.append(
            toxic.T @ on_toxic.astype(np.float32) + mixed.T @ on_mixed.astype(np.float32), on_toxic.sum() + on_mixed.sum()
        )
        slope[:-1] += penalty * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    sample_rows: int = SAMPLE_ROWS, seed: int = 23,
) -> ToxicityModel:
    """Fit on confirmed toxic texts (``toxic`` = 1 in labels) and on unlabelled ones."""
    known = labels.groupBy(id_col).agg(F.max("toxic").alias("toxic")).filter("toxic is not null")
    rates = known.agg(F.avg("toxic"), F.sum("toxic")).first()
    none = ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), -40.0)
    if not rates[1]:
        return none
    prior = min(max(rates[0], 0.001), 0.9)

    chosen = bounded_sample(known.filter("toxic = 1").select(id_col), sample_rows, seed)
    # Written, so that all passes see the same rows.
    toxic = written(docs.join(chosen, id_col, "left_semi").select(text_col), "toxic-sample")
    mixed = written(bounded_sample(docs.select(text_col), sample_rows, seed), "mixed-sample")
    n_toxic, n_mixed = toxic.count(), mixed.count()
    if not n_toxic or not n_mixed:
        return none
    features = telling_features(texts_per_slot(toxic, text_col), n_toxic, texts_per_slot(mixed, text_col), n_mixed, prior)
    unweighted = ToxicityModel(features, np.zeros(len(features)), 0.0)

    def dense(rows: DataFrame, n: int) -> np.ndarray:
        def compute(texts: list[str]) -> list:
            text, feature, often = Grams(texts).by_text(unweighted.numbers)
            cuts = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
            return [pa.ListArray.from_arrays(cuts, pa.array(x, pa.int32())) for x in (feature, often)]

        table = add_text_columns(rows, "features array<int>, often array<int>", compute, text_col, keep=[]).toArrow()
        feature, often = (table[c].combine_chunks() for c in ("features", "often"))
        row = np.repeat(np.arange(n), feature.value_lengths().to_numpy(zero_copy_only=False))
        out = np.zeros((n, len(features)), dtype=np.float32)
        out[row, feature.flatten().to_numpy()] = np.log2(1 + often.flatten().to_numpy())
        return out

    return ToxicityModel(features, *fit_positive_unlabelled(dense(toxic, n_toxic), dense(mixed, n_mixed), prior))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", cut: float = SCORE_CUT, keep: list[str] | None = None
) -> DataFrame:
    """Add score (0 to 1) and predicted (1 at or above the cut)."""

    def compute(texts: list[str]) -> list:
        scores = model.scores(texts)
        return [scores, (scores >= cut).astype(np.int32)]

    return add_text_columns(docs, "score double, predicted int", compute, text_col, keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labelled documents is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", in_fold("doc_id", 3, 1).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 3, 1))
    model = train_toxicity_model(docs.filter("not held_out"), labels)
    return score_toxicity(docs, model, keep=["doc_id", "held_out"])
