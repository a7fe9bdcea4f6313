"""Bounded bit filters over 64-bit keys, built by Spark and read inside tasks.

A filter never misses a key it was built from; other keys pass now and then.  Callers use it
to send less through a shuffle, never to decide a result, so its bounded size costs
work, not correctness.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.worker_memory import release_memory

SMALLEST_BITS, LARGEST_BITS = 22, 27


class KeyFilter:
    """A set of 64-bit keys, told apart by their lowest bits."""

    def __init__(self, words: np.ndarray):
        self._words = words

    @classmethod
    def of(cls, keys: DataFrame, column: Column | str) -> KeyFilter:
        """The filter of all values of a long column: 16 bits or more per key, 0.5 to 16 MB."""
        keys = keys.select((F.col(column) if isinstance(column, str) else column).alias("key"))
        bits = min(max(SMALLEST_BITS, (16 * keys.count()).bit_length()), LARGEST_BITS)
        slot = F.col("key").bitwiseAND((1 << bits) - 1)
        rows = keys.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits"))
        words = np.zeros(1 << (bits - 6), np.uint64)
        for batch in rows.toArrow().to_batches():  # no Python object per row
            words[batch["word"].to_numpy()] = batch["bits"].to_numpy().view(np.uint64)
        release_memory()
        return cls(words)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """For every key whether it may be in the set."""
        slots = keys & np.uint64(64 * len(self._words) - 1)
        return (self._words[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
