"""Near-duplicate texts by SimHash fingerprints, compared bit by bit in bulk.

Each text's word shingles are hashed; a fingerprint bit is set where it is set
in over half of the hashes.  Fingerprints that differ in at most ``radius`` bits
are linked, and linked texts form groups.

All such links are found: with the 64 bits in ``radius`` + 3 blocks, two close
fingerprints agree in at least three whole blocks, so both meet under one key of
three blocks.  Within a run of equal keys, fingerprints are stored vertically
(one row of bits per bit position).  Shifting these bit planes by s compares
every fingerprint with the s-th after it at once; carry-save counters add up the
differing bits, and a block of comparisons is abandoned as soon as every one of
them exceeds the radius.  Equal fingerprints are merged beforehand, and a key
shared by very many fingerprints is spread over pairs of tiles.

Rules: A-Z count as a-z; a text of fewer words than a shingle is one shingle; a
text without words (or null) has fingerprint 0 and links like any other.  Rows
without an id link nothing: they get the group of documents with the same
fingerprint, or null.  Repeated rows each get their group.  Input columns named
like an added one are replaced.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.llm.arrow_text import Words, add_text_columns, ascii_lower, gather_ragged
from pulsekit.llm.components import connected_components, local_roots, written
from pulsekit.sources.tables import read_table

TILE = 4096
# Constants of the XXH64 hash function.
P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def xxh64_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte slices, all slices of one length at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    order = np.argsort(np.minimum(lengths, 256).astype(np.uint16), kind="stable")
    cuts = np.searchsorted(np.minimum(lengths, 256)[order], np.arange(258))
    with np.errstate(over="ignore"):
        for length in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[length] : cuts[length + 1]]
            at = starts[own]
            if length == 256:
                out[own] = [xxhash.xxh64_intdigest(data[a : a + n].tobytes(), seed) for a, n in zip(at, lengths[own])]
                continue
            done = 0
            if length >= 32:
                s = np.uint64(seed)
                lanes = [np.full(len(at), x, dtype=np.uint64) for x in (s + P1 + P2, s + P2, s, s - P1)]
                for done in range(0, length - 31, 32):
                    lanes = [_rotate(v + eights[at + done + 8 * i] * P2, 31) * P1 for i, v in enumerate(lanes)]
                done += 32
                h = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
                for v in lanes:
                    h = (h ^ (_rotate(v * P2, 31) * P1)) * P1 + P4
            else:
                h = np.full(len(at), np.uint64(seed) + P5, dtype=np.uint64)
            h = h + np.uint64(length)
            while done + 8 <= length:
                h = _rotate(h ^ (_rotate(eights[at + done] * P2, 31) * P1), 27) * P1 + P4
                done += 8
            if done + 4 <= length:
                h = _rotate(h ^ ((eights[at + done] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
                done += 4
            for done in range(done, length):
                h = _rotate(h ^ (data[at + done].astype(np.uint64) * P5), 11) * P1
            h = (h ^ (h >> np.uint64(33))) * P2
            h = (h ^ (h >> np.uint64(29))) * P3
            out[own] = h ^ (h >> np.uint64(32))
    return out


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """The SimHash of each text."""
    words = Words(ascii_lower(texts))
    lengths = words.ends - words.starts
    # All words with one space between them.
    starts = np.cumsum(lengths + 1) - (lengths + 1)
    data = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
    data[gather_ragged(starts, lengths)] = words.data[gather_ragged(words.starts, lengths)]

    shingles = np.where(words.counts, np.maximum(words.counts - shingle + 1, 1), 0)
    first = gather_ragged(words.bounds[:-1], shingles)
    last = np.minimum(first + shingle, np.repeat(words.bounds[1:], shingles)) - 1
    hashes = xxh64_slices(data, starts[first], starts[last] + lengths[last] - starts[first])

    # Add up each bit in bytes, over at most 255 hashes of a text, and those sums over the text.
    steps = -(-shingles // 255)
    begins = np.cumsum(shingles) - shingles
    cuts = np.repeat(begins, steps) + 255 * (np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps))
    out = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(shingles)
    if not len(some):
        return out
    step_begins = (np.cumsum(steps) - steps)[some]
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        by_byte = sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        majority = np.add.reduceat(by_byte, step_begins) * 2 > shingles[some, None]
        out[some] |= (majority.astype(np.uint64) << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(axis=1, dtype=np.uint64)
    return out


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row b holds bit b of every fingerprint."""
    size = -(-len(prints) // 64) * 64
    padded = np.zeros(size, dtype="<u8")
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(prints: np.ndarray, runs: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of one run that differ in at most ``radius`` (under 4) bits."""
    rows = np.arange(len(prints))
    planes = bit_planes(prints)
    shift = 0
    while len(rows) > 1:
        shift += 1
        if shift >= len(rows):
            return
        active = np.zeros(planes.shape[1] * 64, dtype=bool)
        active[: len(rows) - shift] = runs[rows[shift:]] == runs[rows[:-shift]]
        if not active.any():
            return
        open_bits = np.packbits(active, bitorder="little").view("<u8")
        words, bits = divmod(shift, 64)
        later = np.zeros_like(planes)
        later[:, : planes.shape[1] - words] = planes[:, words:] >> np.uint64(bits)
        if bits and planes.shape[1] > words + 1:
            later[:, : planes.shape[1] - words - 1] |= planes[:, words + 1 :] << np.uint64(64 - bits)
        ones, twos, beyond = (np.zeros(planes.shape[1], dtype="<u8") for _ in range(3))
        for bit, differs in enumerate(planes ^ later):
            carry = ones & differs
            ones ^= differs
            beyond |= twos & carry
            twos ^= carry
            if bit % 16 == 15 and not (open_bits & ~beyond).any():
                break
        else:
            near = {3: ~beyond, 2: ~beyond & ~(ones & twos), 1: ~beyond & ~twos, 0: ~beyond & ~twos & ~ones}[radius] & open_bits
            hits = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
            if len(hits):
                yield rows[hits], rows[hits + shift]
        # Go on with the runs that are longer than the next shift, once half of the rows can go.
        if shift & (shift + 1) == 0:
            sizes = np.bincount(runs[rows], minlength=int(runs.max()) + 1)
            left = rows[sizes[runs[rows]] > shift + 1]
            if len(left) <= len(rows) // 2:
                rows, planes = left, bit_planes(prints[left])


def link_fingerprints(nodes: DataFrame, radius: int = 3, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all nodes (node, fingerprint) within the radius, directly or by steps."""
    blocks = radius + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in itertools.combinations(range(blocks), 3):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    keyed = nodes.select(
        "node", "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "bits"),
    )
    # Keys with more fingerprints than a tile holds: every pair of their tiles is compared.
    large = keyed.groupBy("choice", "bits").count().filter(F.col("count") > tile).select("choice", "bits", F.ceil(F.col("count") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    spread = keyed.join(large, ["choice", "bits"], "left").withColumn("own", F.coalesce(own, F.lit(0))).select(
        "node", "fingerprint", "choice", "bits",
        F.explode(F.transform(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1), lambda t: F.struct(F.least(t, "own").alias("low"), F.greatest(t, "own").alias("high")))).alias("t"),
    )
    key = ["choice", "bits", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a run cut by the end of a batch waits for the next one."""
        held: pd.DataFrame | None = None
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch.to_pandas()], ignore_index=True)
            if rows is None or rows.empty:
                continue
            change = (rows[key] != rows[key].shift()).any(axis=1).to_numpy()
            runs = np.cumsum(change) - 1
            if batch is not None:
                cut = int(np.flatnonzero(change)[-1])
                held, rows, runs = rows[cut:], rows[:cut], runs[:cut]
            alone = np.bincount(runs)[runs] == 1 if len(runs) else np.zeros(0, dtype=bool)
            rows, runs = rows[~alone], runs[~alone]
            if rows.empty:
                continue
            nodes = rows["node"].to_numpy()
            root = np.arange(len(nodes))
            for i, j in close_pairs(rows["fingerprint"].to_numpy().view(np.uint64), runs, radius):
                root = local_roots(len(nodes), np.concatenate([np.arange(len(nodes)), i]), np.concatenate([root, j]))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], names=["a", "b"])

    flat = spread.select("node", "fingerprint", "choice", "bits", "t.low", "t.high")
    return flat.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, text_col: str = "text", id_col: str = "doc_id",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add fingerprint and component_id, which names a group by its smallest id.

    ``keep`` lists the other columns to return, by default the id alone.
    """
    keep = keep or [id_col]
    prints = written(
        add_text_columns(docs, "fingerprint long", lambda t: [fingerprints(t, shingle).view(np.int64)], text_col, keep),
        "fingerprints",
    )
    # One node for all documents with the same fingerprint, named by the smallest of their ids.
    nodes = written(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "fingerprint-nodes")
    groups = connected_components(link_fingerprints(nodes.filter("node is not null"), radius))
    names = written(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups"
    )
    return prints.join(names, "fingerprint").select(*keep, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """One document of each group: the one with the smallest id.

    Rows that share an id are one document.  A row without an id stays if no
    document with an id has its fingerprint, once per fingerprint.
    """
    groups = near_duplicates(docs, shingle, radius, text_col, id_col, keep=docs.columns)
    unnamed = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    return (
        groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).withColumn("fingerprint", unnamed)
        .dropDuplicates(["component_id", "fingerprint"]).select(*docs.columns)
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their fingerprint in hex and their group of near duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
