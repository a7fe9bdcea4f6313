"""Pack tokenised documents into training windows by minimum bin slack.

Documents keep whole where they fit: a long one gives full windows and one rest;
rests wait in a bounded pool, and a subset-sum table over their lengths picks the
multiset that fills a window best.  What is left at the end of a partition is laid
end to end and cut at powers of two, which need no padding.

Each partition packs the documents it holds, so nothing is shuffled, and a lost task
gives the same windows when it runs again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.word_cache import SpanCache
from cardlens.llm.worker_memory import release_memory
from cardlens.llm.words import span_hashes, text_slices, word_spans

WINDOW = 2048
POOL_ROWS = 4096
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

# A tokenizer that splits texts by this pattern never joins some ASCII neighbours, so words can be cut between them.
LETTERS_DIGITS_MARKS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _parted() -> np.ndarray:
    """For every two bytes, whether a text can be cut between them: at a digit, and where letters and marks meet.

    An apostrophe stays with the letters behind it, and whatever is not ASCII with its neighbours.
    """
    code = np.arange(256)
    shown = (code > 0x20) & (code < 0x7F)
    digit, letter = (code >= 0x30) & (code <= 0x39), shown & (((code | 0x20) >= 0x61) & ((code | 0x20) <= 0x7A))
    mark = shown & ~digit & ~letter
    parted = digit[:, None] | digit | (letter[:, None] & mark) | ((mark & (code != 0x27))[:, None] & letter)
    return parted & shown[:, None] & shown


PARTED = _parted()


def word_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `word_spans`, with words cut into parts that `LETTERS_DIGITS_MARKS` never joins: far fewer distinct ones."""
    starts, ends, _ = word_spans(data, offsets)
    inner = np.zeros(len(data) + 1, bool)
    inner[1:-1] = PARTED[data[:-1], data[1:]]
    inner[offsets] = False  # words of two texts that touch are apart already
    cuts = np.flatnonzero(inner)
    starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return starts, ends, np.searchsorted(starts, offsets)


class WordEncoder:
    """Token ids of whole texts by a tokenizer that drops white space, each distinct word, or part of one, encoded once."""

    def __init__(self, path: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._words = SpanCache(self._encode_words, np.int32)
        self._end = end_id
        splitter = json.loads(self._tokenizer.pre_tokenizer.__getstate__()) if self._tokenizer.pre_tokenizer else {}
        patterns = [step.get("pattern") for step in splitter.get("pretokenizers", [splitter])]
        self._spans = word_parts if patterns[0] == {"Regex": LETTERS_DIGITS_MARKS} else word_spans

    def _encode_words(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast([s.decode() for s in spans], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))

    def forget(self) -> None:
        """Drop the words encoded so far."""
        self._words.clear()

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, with the end id last."""
        for _, data, offsets in text_slices(texts):
            starts, ends, first = self._spans(data, offsets)
            lengths, ids = self._words.runs(self._words.rows(span_hashes(data, starts, ends), data, starts, ends))
            cuts = np.concatenate(([0], np.cumsum(lengths)))[first]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                yield np.append(ids[a:b], np.int32(self._end))


@lru_cache(maxsize=2)
def _encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def fill_window(counts: dict[int, int], capacity: int) -> list[int]:
    """Lengths from the multiset `counts` whose sum comes closest to `capacity` without exceeding it.

    Bit s of a reachable-sum bitset says that some choice adds up to s.  One bitset is
    kept per length added, and going back through them gives how often each was used.
    The longest length is always used, so hard ones don't pile up.
    """
    largest = next((s for s in range(capacity, 0, -1) if s in counts), 0)
    if not largest:
        return []
    goal = capacity - largest
    mask = (1 << goal + 1) - 1
    reached, steps = 1, []
    for size in range(goal, 0, -1):
        if size not in counts:
            continue
        left = counts[size] - (size == largest)
        steps.append((size, reached))
        took = 1
        while left:  # 1, 2, 4, ... copies at a time reach every count up to `left`
            took = min(took, left)
            reached |= (reached << size * took) & mask
            left, took = left - took, took * 2
        if reached >> goal & 1:
            break
    total, chosen = reached.bit_length() - 1, [largest]
    for size, before in reversed(steps):
        used = 0
        while not before >> total & 1:
            used, total = used + 1, total - size
        chosen += [size] * used
    return chosen


class _Packer:
    """Windows of one partition; `pieces` collects the rows that are done."""

    def __init__(self, first_sequence: int, window: int, pool_rows: int):
        self._sequence, self._window, self._pool_rows = first_sequence, window, pool_rows
        self._pool: dict[int, list[tuple]] = {}
        self._counts: dict[int, int] = {}
        self._waiting = 0
        self.pieces: list[tuple] = []

    def _emit(self, parts: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in parts:
            self.pieces.append((doc_id, start, len(ids), doc_tokens, self._sequence, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self._sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self._window * self._window
        for start in range(0, whole, self._window):
            self._emit([(doc_id, start, ids[start : start + self._window], len(ids))])
        if whole < len(ids):
            size = len(ids) - whole
            self._pool.setdefault(size, []).append((doc_id, whole, ids[whole:].copy(), len(ids)))
            self._counts[size] = self._counts.get(size, 0) + 1
            self._waiting += 1
        while self._waiting > self._pool_rows:
            self._emit(self._take(fill_window(self._counts, self._window)))

    def _take(self, sizes: list[int]) -> list[tuple]:
        parts = []
        for size in sizes:
            parts.append(self._pool[size].pop())
            self._counts[size] -= 1
            if not self._counts[size]:
                del self._counts[size], self._pool[size]
        self._waiting -= len(parts)
        return parts

    def finish(self) -> None:
        """Fill windows while they come out full; lay the rest end to end, cut at powers of two."""
        while self._counts:
            sizes = fill_window(self._counts, self._window)
            if sum(sizes) < self._window:
                break
            self._emit(self._take(sizes))
        rest = self._take([size for size, n in sorted(self._counts.items(), reverse=True) for _ in range(n)])
        left = sum(len(part[2]) for part in rest)
        while left:
            room = self._window if left >= self._window else 1 << (left.bit_length() - 1)
            left -= room
            parts = []
            while room:
                doc_id, start, ids, doc_tokens = rest.pop(0)
                parts.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.insert(0, (doc_id, start + room, ids[room:], doc_tokens))
                room -= len(parts[-1][2])
            self._emit(parts)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int = 1, window: int = WINDOW, pool_rows: int = POOL_ROWS
) -> DataFrame:
    """Cut and pack every document (doc_id, text) into sequences of at most `window` tokens.

    A document is its text's ids followed by `end_id`; a null or empty text is that id
    alone.  One row per piece: its document and first token there, its length, the document's tokens, its
    sequence and offset in it, and its ids as little-endian unsigned 32-bit numbers.
    Sequences come out full, or as long as a power of two (at most one per bit of `window` and partition).
    Rows with the same doc_id, or a null one, are packed as documents of their own.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path, end_id)
        packer = _Packer(TaskContext.get().partitionId() << 40, window, pool_rows)
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1)), strict=True):
                packer.add(doc_id, ids)
                if len(packer.pieces) >= 2048:
                    yield _batch(packer.pieces)
                    packer.pieces = []
        packer.finish()
        if packer.pieces:
            yield _batch(packer.pieces)
        del packer
        encoder.forget()
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE_SCHEMA)


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), types, strict=True)], names)
