"""Find credentials in text: fixed patterns, and formats learned as probabilistic automata.

The automata come from labelled credentials by grammar inference: their prefix tree is
folded by merging states whose continuations are statistically compatible, and transition
counts become probabilities.  Every candidate token in a text is scored by how much
likelier a credential automaton makes it than an automaton learned from ordinary tokens, so
a letters-only credential is found and a long plain word is not.
"""

from __future__ import annotations

import math
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.worker_memory import release_memory

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_VALUE = re.compile(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{12}")
LONG_HEX = re.compile(r"[0-9a-f]{16}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
ORDINARY = "ordinary"
TOKENS_KEPT = 1 << 16  # verdicts remembered per task
SPANS = "array<struct<kind string, start int, end int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns in code points, by start and then in the order of KINDS."""
    found = []
    if LONG_VALUE.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    if LONG_HEX.search(text):
        found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def free_tokens(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of every token of 12 or more characters that no span touches; spans come by start."""
    edges = iter(sorted((start, end) for _, start, end in spans))
    taken = next(edges, None)
    for token in TOKEN.finditer(text):
        start, end = token.span()
        while taken and taken[1] <= start:
            taken = next(edges, None)
        if not (taken and taken[0] < end):
            yield start, end


class Automaton:
    """A probabilistic automaton: per state the visits, ends, and count and target of each character."""

    def __init__(self, strings: list[str]):
        self.visits, self.ends = [0], [0]
        self.counts: list[dict[str, int]] = [{}]
        self.targets: list[dict[str, int]] = [{}]
        for string in strings:
            state = 0
            for character in string:
                self.visits[state] += 1
                self.counts[state][character] = self.counts[state].get(character, 0) + 1
                if character not in self.targets[state]:
                    self.targets[state][character] = len(self.visits)
                    for column, empty in ((self.visits, 0), (self.ends, 0), (self.counts, {}), (self.targets, {})):
                        column.append(empty)
                state = self.targets[state][character]
            self.visits[state] += 1
            self.ends[state] += 1
        self.alphabet = len({c for counts in self.counts for c in counts}) + 1

    def compatible(self, one: int, other: int, confidence: float) -> bool:
        """Whether all continuations of two states could come from the same source (Hoeffding's bound)."""
        bound = math.sqrt(0.5 * math.log(2 / confidence))
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if not n or not m:
                continue
            limit = bound * (n**-0.5 + m**-0.5)
            if limit >= 1:
                continue
            if abs(self.ends[a] / n - self.ends[b] / m) > limit:
                return False
            for c in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(c, 0) / n - self.counts[b].get(c, 0) / m) > limit:
                    return False
                if c in self.targets[a] and c in self.targets[b] and (a, b) != (self.targets[a][c], self.targets[b][c]):
                    pairs.append((self.targets[a][c], self.targets[b][c]))
        return True

    def fold(self, into: int, branch: int) -> None:
        """Add the subtree at `branch` to the state `into` and what follows it."""
        pairs = [(into, branch)]
        while pairs:
            a, b = pairs.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, n in self.counts[b].items():
                self.counts[a][c] = self.counts[a].get(c, 0) + n
                if c in self.targets[a]:
                    pairs.append((self.targets[a][c], self.targets[b][c]))
                else:
                    self.targets[a][c] = self.targets[b][c]

    def merge_states(self, confidence: float) -> "Automaton":
        """Fold every subtree into the first settled state it is compatible with; others settle."""
        settled, waiting = [0], deque((0, c) for c in sorted(self.targets[0]))
        while waiting:
            state, character = waiting.popleft()
            branch = self.targets[state][character]
            if branch in settled:
                continue
            match = next((s for s in settled if self.compatible(s, branch, confidence)), None)
            if match is None:
                settled.append(branch)
                waiting.extend((branch, c) for c in sorted(self.targets[branch]))
            else:
                self.targets[state][character] = match
                self.fold(match, branch)
                waiting.extend((s, c) for s in settled for c in sorted(self.targets[s]) if self.targets[s][c] not in settled)
        number = {s: i for i, s in enumerate(settled)}
        self.visits, self.ends, self.counts = ([column[s] for s in settled] for column in (self.visits, self.ends, self.counts))
        self.targets = [{c: number[t] for c, t in self.targets[s].items()} for s in settled]
        return self

    def score(self, string: str) -> float:
        """Mean log-probability of the string's characters; unseen ones count as a hundredth of an occurrence."""
        state, total = 0, 0.0
        for character in string:
            total += math.log((self.counts[state].get(character, 0) + 0.01) / (self.visits[state] + 0.01 * self.alphabet))
            state = self.targets[state].get(character, state)
        return total / max(len(string), 1)


class FormatModel:
    """One automaton per kind of credential, with the score that nearly all of its examples reach, and one for ordinary tokens."""

    def __init__(self, examples: dict[str, list[str]], confidence: float, missed: float):
        self.formats = []
        for kind, strings in sorted(examples.items()):
            if kind == ORDINARY:
                continue
            automaton = Automaton(strings).merge_states(confidence)
            scores = sorted(automaton.score(s) for s in strings)
            lengths = sorted(map(len, strings))
            self.formats.append((kind, automaton, scores[int(missed * len(scores))], lengths[int(missed * len(lengths))]))
        self.ordinary = Automaton(examples[ORDINARY]).merge_states(confidence) if examples.get(ORDINARY) else None

    def matches(self, token: str) -> bool:
        """Whether the token fits a credential format, and fits it better than it fits ordinary text."""
        scores = [automaton.score(token) for _, automaton, least, shortest in self.formats if len(token) >= shortest and automaton.score(token) >= least]
        return bool(scores) and (self.ordinary is None or max(scores) > self.ordinary.score(token))


def labelled_tokens(text: str | None) -> list[tuple[str, str]]:
    """(kind, credential) of the fixed patterns in a text, of an assignment only the value; and all other long tokens as ordinary."""
    text = text or ""
    spans = pattern_spans(text)
    found = [(kind, ASSIGN.match(text, start)[2] if kind == "assign" else text[start:end]) for kind, start, end in spans]
    return found + [(ORDINARY, text[start:end]) for start, end in free_tokens(text, spans)]


def learn_formats(
    documents: DataFrame, per_kind: int = 500, confidence: float = 0.01, missed: float = 0.02
) -> FormatModel:
    """Infer the credential formats from what the fixed patterns label in `text`.

    All documents are searched; up to `per_kind` different credentials of each kind, and as many ordinary tokens, chosen by
    hash, come to the driver as examples.  `missed` is the share of examples that may fall
    below a format's threshold.  Without any label the model is empty and matches nothing.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))
        for texts in batches:
            yield pa.array([[{"kind": k, "value": v} for k, v in set(labelled_tokens(t))] for t in texts.to_pylist()], kind)

    found = F.arrow_udf(run, "array<struct<kind string, value string>>")(F.col("text").cast("string"))
    by_hash = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = (
        documents.select(F.explode(found).alias("found")).select("found.*").distinct()
        .withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= per_kind).collect()
    )
    examples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.kind, r.place)):
        examples.setdefault(row.kind, []).append(row.value)
    return FormatModel(examples, confidence, missed)


def all_spans(text: str | None, matches: Callable[[str], bool]) -> list[tuple[str, int, int]]:
    """The fixed patterns' spans, and as kind `format` the tokens outside them that fit a learned format."""
    text = text or ""
    found = pattern_spans(text)
    added = [("format", start, end) for start, end in free_tokens(text, found) if matches(text[start:end])]
    order = (*KINDS, "format")
    return sorted(found + added, key=lambda s: (s[1], order.index(s[0])))


def secret_spans(text: Column | str, model: FormatModel) -> Column:
    """All spans (kind, start, end; code points, end exclusive) in each whole text; a null text has none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        matches = lru_cache(TOKENS_KEPT)(model.matches)
        for texts in batches:
            found = ([{"kind": k, "start": a, "end": b} for k, a, b in all_spans(t, matches)] for t in texts.to_pylist())
            yield pa.array(found, kind)

    return F.arrow_udf(run, SPANS)(text)


def mask_secrets(text: Column | str, model: FormatModel, mask: str = "[SECRET]") -> Column:
    """The text with every found span replaced by `mask`, overlapping ones by a single one; null stays null."""

    def masked(text: str | None, matches: Callable[[str], bool]) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for _, start, end in all_spans(text, matches):
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join(parts) + text[at:]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matches = lru_cache(TOKENS_KEPT)(model.matches)
        for texts in batches:
            yield pa.array([masked(text, matches) for text in texts.to_pylist()], pa.string())
        release_memory()

    return F.arrow_udf(run, "string")(text)
