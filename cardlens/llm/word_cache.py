"""Per-worker memory of what was computed for a byte span, so that repeated words cost one lookup.

Natural text repeats most of its words.  `SpanCache` keeps, for every distinct
span seen by a Python worker, a run of numbers (token ids, scores) and returns
them for whole batches at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cardlens.llm.words import ranges

Compute = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class SpanCache:
    """Runs of values per span; `compute` gives (run lengths, all values) for new spans.

    At most `limit` spans are remembered; beyond that the memory starts anew, so
    results never depend on it.
    """

    def __init__(self, compute: Compute, dtype: type, limit: int = 400_000):
        self._compute, self._dtype, self._limit = compute, dtype, limit
        self.clear()

    def clear(self) -> None:
        """Forget all spans."""
        self._keys, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._values, self._used = np.zeros(1 << 16, self._dtype), 0

    def rows(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The row of every span; rows stay valid until the next call."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(distinct) > self._limit:
            self.clear()
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == distinct[inside]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            spans = [raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
            lengths, values = self._compute(spans)
            if self._used + len(values) > len(self._values):
                grown = np.zeros(max(2 * len(self._values), self._used + len(values)), self._dtype)
                grown[: self._used] = self._values[: self._used]
                self._values = grown
            self._values[self._used : self._used + len(values)] = values
            rows = len(self._starts) + np.arange(len(new))
            self._starts = np.concatenate((self._starts, self._used + np.cumsum(lengths) - lengths))
            self._lengths = np.concatenate((self._lengths, lengths))
            self._used += len(values)
            self._keys = np.insert(self._keys, at[new], distinct[new])
            self._rows = np.insert(self._rows, at[new], rows)
            at = np.searchsorted(self._keys, distinct)
        return self._rows[at][inverse] if len(distinct) else np.zeros(0, np.int64)

    def runs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run length of every given row, and their values one run after the other."""
        lengths = self._lengths[rows]
        return lengths, self._values[ranges(self._starts[rows], lengths)]
