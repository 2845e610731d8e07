"""Byte-pair encoding and decoding of whole texts, split at forced boundaries first.

Merging only ever builds tokens of the vocabulary.  A pair of neighbouring
bytes that occurs inside no token therefore marks a place where no merge can
reach across: a certain cut.  Words are cut there, each distinct fragment of a
chunk of texts is merged once, and the fragments' ids are concatenated.

The vocabulary file is a ``tokenizer.json`` of the word-end kind: text is put
in NFC and lower case, words are matched by a pattern and white space is
dropped, and the last symbol of a word carries ``</w>``.  Special tokens written
in a text keep their ids.  Decoding joins the tokens' own strings with spaces.

Rules: a null or empty text has no ids and decodes to ""; very long words are
merged with a heap in n log n; repeated texts are encoded alike; an empty table
gives an empty result.  Input columns named like an added one are replaced.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from pulsekit.llm.arrow_text import add_text_columns, gather_ragged
from pulsekit.sources.tables import read_table

WORD_END = "</w>"
# Fragments up to this many bytes are merged together as rows of one matrix.
MATRIX_BYTES = 48
NO_MERGE = np.int32(2**31 - 1)
SPACE, LETTER, NUMBER, OTHER = range(4)
# Code points whose kinds are looked up together.
KIND_BLOCK = 1 << 12
# Text encoded at once in one task; each byte takes up to 80 bytes of work space.
ENCODED_BYTES = 1 << 18


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@functools.cache
def character_kinds() -> np.ndarray:
    """Kind of every code point: SPACE, LETTER, NUMBER or OTHER."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    # One block at a time: a string of all characters and its matches take far more memory than the result.
    for low in range(0, 0x110000, KIND_BLOCK):
        block = "".join(chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(low, low + KIND_BLOCK))
        for kind, members in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
            for m in regex.finditer(members + "+", block):
                kinds[low + m.start() : low + m.end()] = kind
    return kinds


class WordBpe:
    """A vocabulary with its merge ranks and forced boundaries."""

    def __init__(self, content: str):
        data = json.loads(content)
        vocab: dict[str, int] = data["model"]["vocab"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # The word pattern: endings like 's, then runs of letters, single numbers, runs of the rest.
        pattern = data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        *endings, letters_run, number, rest = pattern.split("|")
        if (letters_run, number, rest) != (r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"):
            raise ValueError(f"unknown word pattern: {pattern}")
        self.endings = [np.array([ord(c) for c in e], dtype=np.uint32) for e in endings]
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        # Symbol of each byte inside a word (row 0) and at its end (row 1).
        self.symbols = np.array([[vocab[c + end] for c in letters] for end in ("", WORD_END)], dtype=np.int32)
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in map(tuple, data["model"]["merges"])]
        self.merges = {(a, b): (rank, new) for rank, (a, b, new) in enumerate(pairs)}
        keys = np.array([a << 32 | b for a, b, _ in pairs], dtype=np.int64)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]
        self._merged = np.array([new for *_, new in pairs], dtype=np.int32)

        # inside[a, b]: some token holds the bytes a, b next to each other.
        self.inside = np.zeros((256, 256), dtype=bool)
        for token in vocab:
            own = [byte_of[c] for c in token.removesuffix(WORD_END)]
            self.inside[own[:-1], own[1:]] = True

        names = [*vocab.items(), *self.special.items()]
        strings = [b""] * (max(i for _, i in names) + 1)
        for name, i in names:
            strings[i] = name.encode() + b" "
        self._strings = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self._string_lengths = np.array([len(x) for x in strings], dtype=np.int64)
        self._string_starts = np.cumsum(self._string_lengths) - self._string_lengths

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NO_MERGE)

    def _merge_matrix(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked, leftmost pair of every row until none is left."""
        width = symbols.shape[1]
        lengths = lengths.copy()
        columns = np.arange(width)
        ranks = np.where(columns[1:] < lengths[:, None], self._ranks(symbols[:, :-1], symbols[:, 1:]), NO_MERGE)
        ranks = np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_MERGE)
        live = np.arange(len(symbols))
        while len(live):
            own = ranks[live]
            best = own.argmin(axis=1)
            rank = own[np.arange(len(live)), best]
            going = rank < NO_MERGE
            live, best, rank = live[going], best[going], rank[going]
            if not len(live):
                break
            row = np.arange(len(live))
            shift = np.minimum(columns + (columns > best[:, None]), width - 1)
            sym = np.take_along_axis(symbols[live], shift, axis=1)
            own = np.take_along_axis(ranks[live], shift, axis=1)
            sym[row, best] = self._merged[rank]
            lengths[live] -= 1
            own[:, -1] = NO_MERGE
            following = np.minimum(best + 1, width - 1)
            own[row, best] = np.where(best + 1 < lengths[live], self._ranks(sym[row, best], sym[row, following]), NO_MERGE)
            behind = np.maximum(best - 1, 0)
            own[row, behind] = np.where(best > 0, self._ranks(sym[row, behind], sym[row, best]), own[row, behind])
            symbols[live], ranks[live] = sym, own
        return symbols, lengths

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long fragment, with a heap of pairs and links to neighbours."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap = [(*self.merges[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in self.merges]
        heap = [(rank, i, new, p) for rank, new, i, p in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = new, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (found := self.merges.get((symbols[a], symbols[b]))):
                    heapq.heappush(heap, (found[0], a, found[1], (symbols[a], symbols[b])))
        return [s for s in symbols if s >= 0]

    def _encode_fragments(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct fragments, one after another, and how many each has.

        A fragment that ends its word closes with a line feed.
        """
        offsets = np.frombuffer(fragments.buffers()[1], dtype=np.int64)[fragments.offset : fragments.offset + len(fragments) + 1]
        data = np.frombuffer(fragments.buffers()[2], dtype=np.uint8)
        ends_word = data[offsets[1:] - 1] == 0x0A
        starts, lengths = offsets[:-1], np.diff(offsets) - ends_word
        ids: list[np.ndarray] = []
        order: list[np.ndarray] = []
        counts = np.zeros(len(fragments), dtype=np.int64)
        low = 0
        for width in (4, 8, 12, 16, 24, MATRIX_BYTES):
            own = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            columns = np.arange(width)
            at = np.minimum(starts[own, None] + columns, len(data) - 1)
            last = (columns == lengths[own, None] - 1) & ends_word[own, None]
            symbols, left = self._merge_matrix(self.symbols[last.astype(np.int8), data[at]], lengths[own])
            ids.append(symbols[columns < left[:, None]])
            order.append(own)
            counts[own] = left
        for i in np.flatnonzero(lengths > MATRIX_BYTES):
            symbols = self.symbols[0, data[starts[i] : starts[i] + lengths[i]]]
            if ends_word[i]:
                symbols[-1] = self.symbols[1, data[starts[i] + lengths[i] - 1]]
            own_ids = np.array(self._merge_long(symbols.tolist()), dtype=np.int32)
            ids.append(own_ids)
            order.append(np.array([i]))
            counts[i] = len(own_ids)
        # Back from the order of widths to the order of fragments.
        ordered = np.concatenate(order)
        begins = np.empty(len(fragments), dtype=np.int64)
        begins[ordered] = np.cumsum(counts[ordered]) - counts[ordered]
        return np.concatenate(ids)[gather_ragged(begins, counts)], counts

    def _word_bytes(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 of all words, each closed by a line feed, and where each piece ends in it."""
        # One character at a time, lower case has no special form for a final sigma.
        pieces = [unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in pieces]
        joined = "\n".join(pieces) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kinds = character_kinds()[points]
        start = kinds != SPACE
        start[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        quotes = np.flatnonzero(start[:-1] & (points[:-1] == 0x27) & (kinds[1:] == LETTER))
        for ending in self.endings:
            own = quotes[quotes + len(ending) < len(points)]
            own = own[(points[own[:, None] + np.arange(len(ending))] == ending).all(axis=1)]
            start[own + 1] = False
            start[own + len(ending)] = kinds[own + len(ending)] != SPACE

        widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        kept = kinds != SPACE
        words = np.cumsum(start)
        letters = np.frombuffer(joined.encode(), dtype=np.uint8)[np.repeat(kept, widths)]
        data = np.full(len(letters) + int(words[-1]), 0x0A, dtype=np.uint8)
        data[np.arange(len(letters)) + np.repeat(words[kept] - 1, widths[kept])] = letters
        last = np.cumsum([len(p) + 1 for p in pieces]) - 1
        return data, (np.cumsum(widths * kept) + words)[last]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one text after another, and how many each text has."""
        pieces: list[str] = []
        fixed: list[tuple[int, int]] = []  # special tokens: the piece they stand for, and their id
        first_piece = [0]
        for text in texts:
            for part in self.special_pattern.split(text) if self.special_pattern else [text]:
                if part in self.special:
                    fixed.append((len(pieces), self.special[part]))
                pieces.append("" if part in self.special else part)
            first_piece.append(len(pieces))
        data, piece_ends = self._word_bytes(pieces)
        if len(data):
            # Cut after each word and at every pair of bytes that no token holds.
            cut = ~self.inside[data[:-1], data[1:]] & (data[1:] != 0x0A)
            ends = np.concatenate([np.flatnonzero(cut) + 1, [len(data)]]).astype(np.int64)
            fragments = pa.Array.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(data)]
            ).dictionary_encode()
            which = fragments.indices.to_numpy(zero_copy_only=False)
            ids, counts = self._encode_fragments(fragments.dictionary)
            begins = np.cumsum(counts) - counts
            all_ids = ids[gather_ragged(begins[which], counts[which])]
            sums = np.concatenate([[0], np.cumsum(counts[which])])
            piece_counts = np.diff(sums[np.concatenate([[0], np.searchsorted(ends, piece_ends, side="right")])])
        else:
            all_ids, piece_counts = np.empty(0, dtype=np.int32), np.zeros(len(pieces), dtype=np.int64)
        if fixed:
            at = np.cumsum(piece_counts) - piece_counts
            where = np.array([i for i, _ in fixed])
            all_ids = np.insert(all_ids, at[where], [i for _, i in fixed])
            piece_counts[where] += 1
        sums = np.concatenate([[0], np.cumsum(piece_counts)])
        return all_ids.astype(np.int32), np.diff(sums[first_piece])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """UTF-8 of each text's tokens, joined with spaces."""
        lengths = self._string_lengths[ids]
        data = self._strings[gather_ragged(self._string_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return [data[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


@functools.lru_cache(maxsize=4)
def load_vocabulary(name: str) -> WordBpe:
    """The vocabulary of a file that Spark gave every executor."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordBpe(file.read())


def share_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors, and return the name they load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as an array of integers."""
    name = share_vocabulary(docs.sparkSession, vocabulary)

    def compute(texts: list[str]) -> list:
        ids, counts = load_vocabulary(name).encode(texts)
        return [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))]

    return add_text_columns(docs, f"`{ids_col}` array<int>", compute, text_col, size=ENCODED_BYTES)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; return counts and digests of ids and decoded text."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    name = share_vocabulary(spark, path)

    def compute(texts: list[str]) -> list:
        bpe = load_vocabulary(name)
        ids, counts = bpe.encode(texts)
        cuts = np.concatenate([[0], np.cumsum(counts)])
        packed = ids.astype("<u4")
        ids_digest = [hashlib.sha256(packed[a:b].tobytes()).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]
        return [counts, ids_digest, [hashlib.sha256(t).hexdigest() for t in bpe.decode(ids, counts)]]

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return add_text_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute, keep=["doc_id"])
