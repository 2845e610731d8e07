"""Columns computed from text in Arrow batches, and vectorised word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text handled at once in one task; a longer single text is handled alone.
CHUNK_BYTES = 1 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str | int, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``size`` bytes of text (always at least one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)
        # Batches of long texts are large, and Arrow would keep their memory for later ones.
        pa.default_memory_pool().release_unused()


def add_text_columns(
    df: DataFrame, columns: str, compute: Callable[[list[str]], list], text_col: str = "text", keep: list[str] | None = None,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Append columns computed from a text column, one chunk of texts (about ``size`` bytes) at a time.

    ``columns`` is a DDL string; ``compute`` gets the chunk's texts (null as "")
    and returns one Arrow array, numpy array or list per new column.  ``keep``
    names the input columns to return (all by default); those that share a new
    column's name are replaced.
    """
    added = StructType.fromDDL(columns)
    taken = {f.name.lower() for f in added.fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken and (keep is None or f.name in keep)]
    names = [f.name for f in kept]
    # The text travels once: as the kept column, or as one more that stays behind.
    extra = [] if text_col in names else [df[f"`{text_col}`"].alias("__text")]
    at = names.index(text_col) if text_col in names else len(names)
    schema = StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [f.type for f in to_arrow_schema(added)]
        for chunk in text_chunks(batches, at, size):
            texts = [t or "" for t in chunk.column(at).to_pylist()]
            new = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(compute(texts), types)]
            yield pa.RecordBatch.from_arrays([*chunk.columns[: len(names)], *new], names=schema.names)

    return df.select(*[df[f"`{n}`"] for n in names], *extra).mapInArrow(run, schema)


class Words:
    """The words of some texts: UTF-8 bytes, distinct words, and each word's text."""

    def __init__(self, texts: list[bytes], separator: np.ndarray = SPACE):
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        apart = separator[data]
        edges = np.flatnonzero(np.diff(apart, prepend=True))
        self.data = data
        self.starts, self.ends = edges[0::2], edges[1::2]
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        #: Word positions at which each text begins, and the end.
        self.bounds = np.searchsorted(self.starts, np.concatenate([[0], np.cumsum(lengths)]))
        self._letters = data[~apart]

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Index of each word into the distinct words, and those words (binary)."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)]).astype(np.int64)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, pa.py_buffer(offsets), pa.py_buffer(self._letters)]
        ).dictionary_encode()
        return words.indices.to_numpy(zero_copy_only=False), words.dictionary


def ascii_lower(texts: list[str]) -> list[bytes]:
    """UTF-8 bytes with A-Z lower-cased and every other character as it is."""
    return [t.encode("utf-8", "surrogatepass").lower() for t in texts]


def gather_ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every (start, length) run, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
