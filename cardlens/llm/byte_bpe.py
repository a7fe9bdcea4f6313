"""Byte-level BPE over whole texts: encoding with the tokenizers library, and decoding.

A rank file maps byte strings to ids.  The library works on characters, so every
byte is written as one printable character; offsets and decoding go back through
the same table.  Encoding runs over Arrow batches: a text is cut where a white-space
run follows other text (no token crosses such a place), and each distinct
piece is encoded once per worker.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.llm.word_cache import SpanCache
from cardlens.llm.worker_memory import release_memory
from cardlens.llm.words import IS_SPACE, ranges, span_hashes, text_slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]):
    """A tokenizer that merges the neighbouring pair of lowest rank first, whatever the pair's parts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    names = byte_characters()
    spelled = {token: "".join(names[b] for b in token) for token in ranks}
    merges = [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    return tokenizer


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of pieces that can be encoded apart: white space with the text that follows it.

    No cut is made after a character that may itself be white space outside ASCII.
    """
    space = IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    wide = np.flatnonzero(cut[:-1] & np.concatenate(([False], data[:-1] >= 0x80)))
    if len(wide):
        two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
        cut[wide[(two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))]] = False
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class Encoder:
    """Token ids of Arrow string arrays; one instance per worker and rank file."""

    def __init__(self, path: str):
        self._tokenizer = build_tokenizer(read_ranks(path))
        self._pieces = SpanCache(self._encode_pieces, np.int32, limit=1_200_000)

    def _encode_pieces(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast([s.decode() for s in spans], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        counts, values = [np.zeros(1, np.int64)], []
        for _, data, offsets in text_slices(texts):
            starts, ends = piece_spans(data, offsets)
            rows = self._pieces.rows(span_hashes(data, starts, ends), data, starts, ends)
            lengths, ids = self._pieces.runs(rows)
            before = np.concatenate(([0], np.cumsum(lengths)))
            counts.append(np.diff(before[np.searchsorted(starts, offsets)]))
            values.append(ids)
        flat = np.concatenate(values) if values else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(flat, pa.int32()))


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(maxsize=2)
def _byte_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes, and each id's start and length there; unknown ids have none."""
    ranks = read_ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    ordered = b"".join(sorted(ranks, key=ranks.__getitem__))
    return np.frombuffer(ordered, np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_ids(ids: pa.ListArray, path: str) -> pa.Array:
    """The bytes that the ids stand for; a null list gives none."""
    table, starts, lengths = _byte_table(path)
    counts = np.array(ids.value_lengths().fill_null(0), np.int64)
    flat = np.asarray(ids.flatten(), np.int64)
    step = 1 << 17
    parts = [table[ranges(starts[part], lengths[part])] for part in (flat[a : a + step] for a in range(0, len(flat), step))]
    ends = np.concatenate(([0], np.cumsum(lengths[flat])))[np.concatenate(([0], np.cumsum(counts)))]
    data = np.concatenate(parts) if parts else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])


def character_offsets(ids: list[int], path: str) -> list[tuple[int, int]]:
    """First and last code point (end exclusive) that each token touches in the decoded text.

    Tokens that split one character both hold its position.
    """
    table, starts, lengths = _byte_table(path)
    flat = np.asarray(ids, np.int64)
    data = table[ranges(starts[flat], lengths[flat])]
    character = np.cumsum((data & 0xC0) != 0x80)
    ends = np.cumsum(lengths[flat])
    return [(int(character[a]) - 1, int(character[b - 1])) for a, b in zip(ends - lengths[flat], ends, strict=True)]


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids (array<int>) of each whole text; a null text gives an empty array.  No special tokens."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path)
        for texts in batches:
            yield encoder(texts)
        release_memory()

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes (binary) that each array of ids stands for.

    Bytes are whole even where tokens split a character, so the column can be
    cast to a string if the ids are those of a whole text.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in batches:
            yield decode_ids(some, ranks_path).cast(pa.binary())
        release_memory()

    return F.arrow_udf(run, "binary")(ids)
