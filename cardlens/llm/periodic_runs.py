"""Stretches of text that repeat themselves: the same words over and over with a fixed period.

Loops of this kind come from broken crawls, templates and language models that got stuck.  All texts
of a batch are compressed into one run-length grammar by recompression: equal neighbours
become blocks, then pairs of neighbours become single symbols, in turn, until each text is one symbol.
Equal stretches get equal symbols except at their ends, so the grammar tells how far two places agree in
a logarithmic number of steps.  Candidates lie on a grid per period (places 0, 2q, 4q ... for
period q), and the extension to both sides gives each run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.llm.words import mix, ranges, text_slices

SEPARATOR = 0  # stands between texts and never joins a symbol
CANDIDATES_AT_ONCE = 1 << 21

RUNS_TYPE = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass(frozen=True)
class Level:
    """One layer of the grammar.

    Symbol j of the layer above covers symbols first[j] to first[j + 1] - 1 of this one, and `parent` is the
    way back.  In a block layer these are all equal, in a pair layer there are one or two.
    """

    symbols: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        """The same layer read from right to left."""
        above = len(self.first) - 2
        return Level(self.symbols[::-1], len(self.symbols) - self.first[::-1], above - self.parent[::-1], self.blocks)


def compress(symbols: np.ndarray) -> list[Level]:
    """The grammar of a sequence that begins and ends with a separator; the last layer has no parents."""
    levels, turn = [], 0
    fresh = int(symbols.max()) + 1
    while np.any((symbols[1:] != SEPARATOR) & (symbols[:-1] != SEPARATOR)):
        blocks = turn % 2 == 0
        if blocks:
            joined = (symbols[1:] == symbols[:-1]) & (symbols[1:] != SEPARATOR)
        else:
            side = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
            inner = symbols != SEPARATOR
            joined = inner[:-1] & inner[1:] & ~side[:-1] & side[1:]
        first = np.flatnonzero(np.concatenate(([True], ~joined)))
        sizes = np.diff(np.append(first, len(symbols)))
        above = symbols[first]
        merged = np.flatnonzero(sizes > 1)
        second = sizes[merged] if blocks else symbols[first[merged] + 1]
        _, names = np.unique(above[merged] * (int(second.max(initial=0)) + 1) + second, return_inverse=True)
        above[merged] = fresh + names
        fresh += int(names.max(initial=-1)) + 1
        levels.append(Level(symbols, np.append(first, len(symbols)), np.repeat(np.arange(len(first)), sizes), blocks))
        symbols, turn = above, turn + 1
    none = np.zeros(0, np.int64)
    return [*levels, Level(symbols, none, none, False)]


def _advance(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Steps to take over equal symbols so that at least one side ends its parent (0 where the symbols differ)."""
    equal = level.symbols[a] == level.symbols[b]
    if not level.blocks:
        return equal.astype(np.int64)
    left = np.minimum(level.first[level.parent[a] + 1] - a, level.first[level.parent[b] + 1] - b)
    return np.where(equal, left, 0)


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest layer agree from places a and b on (a < b, both in one text)."""
    origin, a, b = a, a.copy(), b.copy()
    stop = np.full(len(a), len(levels) - 1)  # the layer where a query first meets different symbols
    climbing = np.arange(len(a))
    for height, level in enumerate(levels[:-1]):
        x, y = a[climbing], b[climbing]
        inside = (level.first[level.parent[x]] != x) | (level.first[level.parent[y]] != y)
        steps = np.where(inside, _advance(level, x, y), 0)
        x, y = x + steps, y + steps
        up, other = level.parent[x], level.parent[y]
        aligned = (level.first[up] == x) & (level.first[other] == y) & (level.symbols[x] == level.symbols[y])
        a[climbing], b[climbing] = np.where(aligned, up, x), np.where(aligned, other, y)
        stop[climbing[~aligned]] = height
        climbing = climbing[aligned]
    for height in range(len(levels) - 2, -1, -1):
        level = levels[height]
        falling = np.flatnonzero(stop > height)
        x, y = level.first[a[falling]], level.first[b[falling]]
        steps = _advance(level, x, y)
        a[falling], b[falling] = x + steps, y + steps
    return a - origin


def _candidates(symbols: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods q with equal words at i, i + q and i + 2q, on a grid that every run of 4q words meets."""
    most = lengths // 4
    text = np.repeat(np.arange(len(lengths)), most)
    period = ranges(np.ones(len(most), np.int64), most)
    points = (lengths[text] - 1 - 2 * period) // (2 * period) + 1
    total = np.cumsum(points)
    low = 0
    while low < len(points):
        high = max(low + 1, int(np.searchsorted(total, total[low] - points[low] + CANDIDATES_AT_ONCE, "right")))
        part = slice(low, high)
        q = np.repeat(period[part], points[part])
        i = np.repeat(begins[text[part]], points[part]) + 2 * q * ranges(np.zeros(high - low, np.int64), points[part])
        hit = symbols[i] == symbols[i + q]
        i, q = i[hit], q[hit]
        hit = symbols[i] == symbols[i + 2 * q]
        yield i[hit], q[hit]
        low = high


def find_runs(words: np.ndarray, lengths: np.ndarray, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, length and smallest period of every run, by text, start and period.

    `words` holds the word numbers (1 or more) of all texts one after the other.  A run has at least `shortest` words
    and four periods, and no neighbouring word continues it.
    """
    def laid_out(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begins = np.cumsum(lengths[chosen] + 1) - lengths[chosen]
        symbols = np.full(int(lengths[chosen].sum()) + len(chosen) + 1, SEPARATOR, np.int64)
        symbols[ranges(begins, lengths[chosen])] = words[ranges(offsets[chosen], lengths[chosen])]
        return symbols, begins

    offsets = np.cumsum(lengths) - lengths
    chosen = np.flatnonzero(lengths >= shortest)
    symbols, begins = laid_out(chosen)
    found = [np.concatenate(part) for part in zip(*_candidates(symbols, begins, lengths[chosen]), strict=True)]
    empty = np.zeros(0, np.int64)
    if not found or not len(found[0]):
        return empty, empty, empty, empty
    place, period = found
    owner = np.searchsorted(begins, place, "right") - 1
    busy, owner = np.unique(owner, return_inverse=True)  # only texts with candidates enter the grammar
    within = place - begins[busy][owner]
    chosen = chosen[busy]
    symbols, begins = laid_out(chosen)
    place = begins[owner] + within

    levels = compress(symbols)
    ahead = common_extension(levels, place, place + period)
    backward = [level.mirrored() if len(level.first) else Level(level.symbols[::-1], level.first, level.parent, False) for level in levels]
    size = len(symbols)
    behind = common_extension(backward, size - place - period, size - place)
    start, end = place - behind, place + period + ahead
    whole = end - start >= np.maximum(shortest, 4 * period)
    start, end, period, owner = start[whole], end[whole], period[whole], owner[whole]
    order = np.lexsort((period, end, start))
    start, end, period, owner = start[order], end[order], period[order], owner[order]
    keep = np.ones(len(start), bool)  # one stretch may show multiples of its period as well
    keep[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period, owner = start[keep], end[keep], period[keep], owner[keep]
    order = np.lexsort((period, start))
    start, end, period, owner = start[order], end[order], period[order], owner[order]
    return chosen[owner], start - begins[owner], end - start, period


def _collapse(texts: pa.Array) -> Iterator[tuple[list[dict], str]]:
    for _, data, bounds in text_slices(texts):
        raw = data.tobytes()
        split = [raw[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        numbers: dict[bytes, int] = {}
        lengths = np.array([len(found) for found in split], np.int64)
        ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for found in split for w in found), np.int64, int(lengths.sum()))
        runs: dict[int, list[dict]] = {}
        for text, start, length, period in zip(*(part.tolist() for part in find_runs(ids, lengths)), strict=True):
            runs.setdefault(text, []).append({"start": start, "length": length, "period": period})
        for text, found in enumerate(split):
            if text in runs:
                kept = np.ones(len(found), bool)
                for run in runs[text]:
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                found = [found[i] for i in np.flatnonzero(kept).tolist()]
            yield runs.get(text, []), b" ".join(found).decode()


def collapse_runs(text: Column | str) -> Column:
    """struct<runs, text>: the periodic runs of each whole text, and its words without the repetitions.

    Words are divided by ASCII white space and numbered from 0.  A run is a stretch of consecutive words with
    smallest period q, at least 6 words and 4q long, that its neighbours do not continue; runs come by start, then period.
    The first period of a run stays, its other words go; kept words are joined by one space.
    A null or empty text has no run and gives an empty text.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, kept = zip(*_collapse(texts), strict=True) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(kept, pa.string())], ["runs", "text"])

    return F.arrow_udf(run, RUNS_TYPE)(text)
