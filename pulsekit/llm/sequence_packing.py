"""Pack whole documents into as few fixed-length token sequences as possible.

Only a document longer than a sequence is cut, into full sequences after a first
piece that holds the rest.  How pieces share sequences depends on their lengths
alone, so the driver plans over the number of pieces of each length (never more
rows than a sequence has tokens), and every piece then finds its own place by its
length and its rank among the pieces of that length.

The plan first reduces the instance by dominance: where one small set of pieces
beside a given piece is provably at least as good as every other set that fits
there, that sequence is fixed for good.  The pieces that remain go, longest first,
where they leave the least room.

Rules: a null or empty text is one piece that holds the end id alone; equal rows
are packed each by itself; an empty table gives an empty result.  Input columns
named like an added one are replaced.
"""

from __future__ import annotations

import functools
import json
import os
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsekit.llm.arrow_text import text_chunks
from pulsekit.llm.components import written
from pulsekit.llm.word_bpe import byte_letters, share_vocabulary
from pulsekit.sources.tables import read_table

#: The split pattern of byte-level vocabularies of this kind.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=4)
def load_encoding(name: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``tokenizer.json`` that Spark gave every executor."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        data = json.load(file)
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def cut_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The token ids of every document and an end id, in pieces of at most ``capacity``.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit integers) to the ``keep`` columns.
    """
    name = share_vocabulary(docs.sparkSession, vocabulary)
    added = StructType.fromDDL("piece int, start long, length int, token_ids binary")
    kept = [f for f in docs.schema.fields if f.name.lower() not in added.fieldNames() and (keep is None or f.name in keep)]
    schema = StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(name)
        for chunk in text_chunks(batches, len(kept)):
            pieces = []
            for row, text in enumerate(chunk.column(len(kept)).to_pylist()):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], dtype="<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    pieces.append((row, piece, start, end - start, ids[start:end].tobytes()))
            rows, *new = zip(*pieces)
            columns = [pa.array(x, t) for x, t in zip(new, (pa.int32(), pa.int64(), pa.int32(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([*[c.take(pa.array(rows)) for c in chunk.columns[: len(kept)]], *columns], names=schema.names)

    return docs.select(*[docs[f"`{f.name}`"] for f in kept], docs[f"`{text_col}`"].alias("__text")).mapInArrow(run, schema)


def dominating_set(count: np.ndarray, own: int, capacity: int) -> list[int] | None:
    """Lengths that are the best company for a piece of length ``own``, whatever the rest does.

    Another company is no better if each of its pieces, or groups of them, could
    give way to one larger piece of this set.  None if no set of up to two is
    known to be best.
    """
    left = count.copy()
    left[own] -= 1
    room = capacity - own
    lengths = np.flatnonzero(left)
    fitting = lengths[lengths <= room]
    if not len(fitting):
        return []
    largest = int(fitting[-1])
    smallest = np.repeat(lengths[:3], np.minimum(left[lengths[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return [largest]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # Two more pieces fit at most.  First the largest pair that does: one piece as large as both is better.
    highest = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0))
    partner = highest[np.minimum(room - fitting, fitting)]
    alone = (partner == fitting) & (left[fitting] < 2)
    partner[alone] = highest[fitting[alone] - 1]
    if (fitting + partner)[partner > 0].max(initial=0) <= largest:
        return [largest]
    # Then the largest piece and the largest beside it, unless two pieces fit that are both larger than the latter.
    left[largest] -= 1
    beside = np.flatnonzero(left[: room - largest + 1])
    if not len(beside):
        return None
    second = int(beside[-1])
    longer = np.flatnonzero(left[second + 1 :])[:2] + second + 1
    pair = np.repeat(longer, np.minimum(left[longer], 2))[:2]
    return [largest, second] if len(pair) < 2 or pair.sum() > room else None


def plan_sequences(count: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``count[length]`` pieces of every length, as rows of six numbers.

    A row (length, rank, each, sequence, n, offset) puts the pieces of that length
    from that rank on into n sequences, ``each`` of them side by side from the offset.
    """
    count = count.copy()
    steps: list[tuple[int, ...]] = []
    used: Counter[int] = Counter()
    sequences = 0

    def put(length: int, each: int, first: int, n: int, offset: int) -> None:
        steps.append((length, used[length], each, first, n, offset))
        used[length] += each * n
        count[length] -= each * n

    # Sequences by the room they have left: runs (first sequence, how many).
    rooms: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)
    fixed = True
    while fixed:
        fixed = False
        for own in np.flatnonzero(count)[::-1].tolist():
            while count[own] and (beside := dominating_set(count, own, capacity)) is not None:
                need = Counter([own, *beside])
                n = min(int(count[length]) // k for length, k in need.items())
                offset = 0
                for length, k in need.items():
                    put(length, k, sequences, n, offset)
                    offset += k * length
                sequences += n
                fixed = True
    for length in np.flatnonzero(count)[::-1].tolist():
        for room in range(length, capacity):
            while count[length] and rooms[room]:
                first, n = rooms[room].pop()
                each = min(room // length, int(count[length]))
                filled = min(n, int(count[length]) // each)
                put(length, each, first, filled, capacity - room)
                rooms[room - each * length].append((first, filled))
                if filled < n:
                    rooms[room].append((first + filled, n - filled))
        while count[length]:
            each = min(capacity // length, int(count[length]))
            n = int(count[length]) // each
            put(length, each, sequences, n, 0)
            rooms[capacity - each * length].append((sequences, n))
            sequences += n
    return np.array(steps, dtype=np.int64).reshape(-1, 6)


def number_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``lane`` (the task that wrote the row) and ``place`` (its rank by length in there)."""
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("lane int, place long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            place = np.empty(batch.num_rows, dtype=np.int64)
            for i, length in enumerate(batch.column("length").to_pylist()):
                place[i] = seen[length]
                seen[length] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([lane] * len(place), pa.int32()), pa.array(place)], names=schema.names)

    return pieces.mapInArrow(run, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``."""
    pieces = pieces.drop("lane", "place", "sequence_id", "offset")
    # Written once, so every later step sees each piece under the same lane and place.
    numbered = written(number_by_length(pieces), "numbered-pieces")
    by_lane = numbered.groupBy("length", "lane").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_lane.select(
        F.col("length").alias("__length"), F.col("lane").alias("__lane"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__before")
    )
    count = np.zeros(capacity + 1, dtype=np.int64)
    for row in by_lane.groupBy("length").agg(F.sum("n").alias("n")).collect():
        count[row.length] = row.n
    steps = plan_sequences(count, capacity)
    steps = steps[np.lexsort((steps[:, 1], steps[:, 0]))]
    keys = steps[:, 0] << 48 | steps[:, 1]
    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch.column("__rank").to_numpy(zero_copy_only=False)
            _, first, each, sequence, _, offset = steps[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            turn = rank - first
            new = [pa.array(sequence + turn // each), pa.array(offset + turn % each * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], names=schema.names)

    same = (F.col("length") == F.col("__length")) & (F.col("lane") == F.col("__lane"))
    ranked = numbered.join(offsets, same).select(*pieces.columns, (F.col("place") + F.col("__before")).alias("__rank"))
    return ranked.mapInArrow(run, schema)


def joined_sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids): the packed sequences themselves, each at most ``capacity`` ids long."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    whole = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(whole.alias("token_ids"))


def document_packing(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of every piece's ids."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_pieces(read_table(spark, data_dir, "documents"), path, keep=["doc_id"])
    checked = pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("token_ids").alias("ids_crc32"))
    return pack_pieces(checked)
