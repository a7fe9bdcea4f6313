"""Quality rules from surface counts and from how well a public vocabulary fits the text.

Ordinary prose splits into long, varied vocabulary pieces.  Shouted text, symbol noise,
keyboard mash and foreign scripts split into short ones, fall back to single bytes, or repeat a
few pieces.  Each document is measured whole and held against a band of its
language, or of its script where too few documents share the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.word_cache import SpanCache
from cardlens.llm.words import IS_SPACE, mix, span_hashes, text_slices, window_hashes, word_spans
from cardlens.plans.workspace import write_and_reload

IS_SYMBOL = np.zeros(256, dtype=bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5

#: Least length-free entropy, least characters per token and largest share of byte tokens of ordinary prose, by script.
#: They leave room below running text: Latin and Cyrillic words are whole pieces, the letters of other scripts often single ones,
#: and some Asian scripts are written in bytes only.
SCRIPT_LIMITS = {
    "latin": (6.5, 1.2, 0.1),
    "cyrillic": (6.5, 1.2, 0.1),
    "han": (6.2, 0.6, 0.3),
    "hangul": (5.8, 0.5, 0.25),
    "letters": (4.5, 0.5, 0.3),  # Greek, Armenian, Hebrew, Arabic
    "asian": (3.5, 0.25, 1.0),  # Indic scripts, Thai, Georgian, Khmer and their neighbours
}
SCRIPTS = tuple(SCRIPT_LIMITS)
#: Script of a character by its first UTF-8 byte; -1 for marks, digits and later bytes.
SCRIPT_OF = np.full(256, -1, np.int64)
for _script, _first, _last in (
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xCA), ("letters", 0xCD, 0xCF), ("cyrillic", 0xD0, 0xD3),
    ("letters", 0xD4, 0xDF), ("asian", 0xE0, 0xE1), ("han", 0xE3, 0xE9), ("hangul", 0xEA, 0xED),
):
    SCRIPT_OF[_first : _last + 1] = SCRIPTS.index(_script)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens", "script")


class Measurer:
    """Counts and token entropy of whole texts; one instance per worker."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_path)
        self._is_byte = np.array([self._model.is_byte(i) or self._model.is_unknown(i) for i in range(self._model.get_piece_size())])
        self._words = SpanCache(self._encode_words, np.int32)

    def _encode_words(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode([s.decode() for s in spans], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """An array of COUNTS by text, and the entropy of each text's tokens in bits."""
        counts, entropies = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros(0)]
        for _, data, offsets in text_slices(texts):
            starts, ends, first = word_spans(data, offsets)
            hashes = span_hashes(data, starts, ends)
            lengths, ids = self._words.runs(self._words.rows(hashes, data, starts, ends))
            tokens = np.concatenate(([0], np.cumsum(lengths)))[first]

            def per_text(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[cuts])

            counts.append(np.stack([
                np.diff(first),
                per_text(((data & 0xC0) != 0x80) & ~IS_SPACE[data], offsets),
                per_text(IS_SYMBOL[data], offsets),
                repeated_lines(data, offsets, starts),
                per_text(in_repeated_window(hashes, first), first),
                np.diff(tokens),
                per_text(self._is_byte[ids], tokens),
                main_script(data, offsets),
            ], axis=1))
            entropies.append(run_entropy(ids, tokens))
        return np.concatenate(counts), np.concatenate(entropies)


def _text_keys(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within the same text."""
    return mix(hashes + texts.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))


def repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate((breaks + 1, offsets[:-1])))
    ends = np.sort(np.concatenate((breaks, offsets[1:])))
    full = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[full], ends[full]
    texts = np.searchsorted(offsets, starts, "right") - 1
    _, kept = np.unique(_text_keys(span_hashes(data, starts, ends), texts), return_index=True)
    n = len(offsets) - 1
    return np.bincount(texts, minlength=n) - np.bincount(texts[kept], minlength=n)


def in_repeated_window(hashes: np.ndarray, first: np.ndarray, size: int = REPEAT_WINDOW) -> np.ndarray:
    """For every word, whether it lies in a window of `size` words found twice or more in its text."""
    windows = window_hashes(hashes, size)
    covered = np.zeros(len(hashes) + 1, np.int64)
    if len(windows):
        texts = np.searchsorted(first, np.arange(len(windows)), "right") - 1
        inside = np.flatnonzero(np.arange(len(windows)) + size <= first[texts + 1])
        _, inverse, found = np.unique(_text_keys(windows[inside], texts[inside]), return_inverse=True, return_counts=True)
        repeated = inside[found[inverse] > 1]
        covered[repeated] += 1
        np.subtract.at(covered, repeated + size, 1)
    return np.cumsum(covered[:-1]) > 0


def main_script(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the place in SCRIPTS of the script with most letters; the first one if there are none."""
    plain = np.concatenate(([0], np.cumsum(SCRIPT_OF[data] == 0, dtype=np.int64)))[offsets]
    wide = np.flatnonzero(SCRIPT_OF[data] > 0)
    texts, n = np.searchsorted(offsets, wide, "right") - 1, len(offsets) - 1
    letters = np.bincount(texts * len(SCRIPTS) + SCRIPT_OF[data[wide]], minlength=n * len(SCRIPTS)).reshape(n, len(SCRIPTS))
    letters[:, 0] = np.diff(plain)
    return letters.argmax(axis=1)


def run_entropy(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Shannon entropy in bits of the ids between each two cuts; 0 where there are none."""
    lengths = np.diff(cuts)
    texts = np.repeat(np.arange(len(lengths)), lengths)
    keys, found = np.unique(texts << 32 | ids, return_counts=True)
    texts = keys >> 32
    sums = np.bincount(texts, found * np.log2(found), minlength=len(lengths))
    return np.where(lengths > 0, np.log2(np.maximum(lengths, 1)) - sums / np.maximum(lengths, 1), 0.0)


@lru_cache(maxsize=2)
def _measurer(model_path: str) -> Measurer:
    return Measurer(model_path)


def measure(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id and lang with COUNTS and token_entropy of every whole text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, entropy = _measurer(model_path)(batch.column(2))
            columns = [batch.column(0), batch.column(1), *(pa.array(c) for c in counts.T), pa.array(entropy)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *COUNTS, "token_entropy"])

    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", token_entropy double"
    return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(run, schema)


def judge(
    documents: DataFrame,
    model_path: str,
    entropy_spread: float = 3.0,
    length_spread: float = 5.0,
    byte_share: float = 0.1,
    least_documents: int = 30,
) -> DataFrame:
    """Measure every document and decide which to keep.

    `base_failed`: under 10 words, or over 20 % of them in repeated 5-word windows.
    The others are held against the band of their language and length (by powers of two
    of the token count), fitted on all documents that pass the base rule: a document is rejected
    if its token entropy lies over `entropy_spread` standard deviations below the median, its characters per
    token over `length_spread` below, or its share of byte tokens over `byte_share` above.
    The spread is the wider of the two quartile distances, so small groups reject little.  A null lang is a group of its own.

    Where fewer than `least_documents` share language and length, the band of the language over all lengths
    decides, with the entropy freed from the length and more room for short texts, which scatter more; where fewer share the language, SCRIPT_LIMITS do.
    """
    tokens = F.greatest("n_tokens", F.lit(1))
    measured = measure(documents, model_path).withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "chars_per_token": F.col("word_chars") / tokens,
        "byte_token_share": F.col("n_byte_tokens") / tokens,
        "length_band": F.floor(F.log2(tokens)).cast("int"),
        # n tokens of prose have about 12 / sqrt(n) bits less than an endless text
        "free_entropy": F.col("token_entropy") + 12 / F.sqrt(tokens),
    })
    measured = write_and_reload(measured, "fertility")
    quartiles = [0.25, 0.5, 0.75]

    def bands(name: str, entropy: str, *keys: str) -> DataFrame:
        found = measured.filter(~F.col("base_failed")).groupBy(*(F.col(key).alias(f"{name}_{key}") for key in keys)).agg(
            F.count("*").alias(f"{name}_documents"),
            F.percentile_approx(entropy, quartiles, 1000).alias(f"{name}_entropies"),
            F.percentile_approx("chars_per_token", quartiles, 1000).alias(f"{name}_lengths"),
            F.percentile_approx("byte_token_share", 0.5, 1000).alias(f"{name}_shares"),
        )
        return F.broadcast(found.filter(F.col(f"{name}_documents") >= least_documents))

    def below(value: str, band: str, spread: Column) -> Column:
        low, middle, high = (F.col(band)[k] for k in range(3))
        deviation = F.greatest(middle - low, high - middle) / 0.6745
        return F.col(value) < middle - spread * F.greatest(deviation, F.lit(1e-3))

    def odd(name: str, entropy: str, room: Column) -> Column:  # null without a band
        return (
            below(entropy, f"{name}_entropies", entropy_spread * room)
            | below("chars_per_token", f"{name}_lengths", length_spread * room)
            | (F.col("byte_token_share") > F.col(f"{name}_shares") + byte_share)
        )

    entropy, length, share = (F.array(*map(F.lit, limits))[F.col("script").cast("int")] for limits in zip(*SCRIPT_LIMITS.values(), strict=True))
    odd_script = (F.col("free_entropy") < entropy) | (F.col("chars_per_token") < length) | (F.col("byte_token_share") > share)
    verdict = F.coalesce(odd("near", "token_entropy", F.lit(1.0)), odd("all", "free_entropy", F.sqrt(1 + 100 / tokens)), odd_script)
    near = F.col("lang").eqNullSafe(F.col("near_lang")) & (F.col("length_band") == F.col("near_length_band"))
    judged = measured.join(bands("near", "token_entropy", "lang", "length_band"), near, "left").join(
        bands("all", "free_entropy", "lang"), F.col("lang").eqNullSafe(F.col("all_lang")), "left"
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~verdict).alias("kept"),
        "lang", "n_tokens", "chars_per_token", "byte_token_share", "token_entropy",
    )
