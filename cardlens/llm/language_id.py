"""Language identification by a linear-chain conditional random field over words.

Each word gets a score per language from its byte n-grams (with word edges, so prefixes and
suffixes count) and from a lexicon of whole words; learned transitions say how likely a
text switches language from word to word.  Forward-backward gives every word's language
probabilities, also where a text mixes languages, and their mean over the text decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.examples import labelled_texts
from cardlens.llm.word_cache import SpanCache
from cardlens.llm.worker_memory import release_memory
from cardlens.llm.words import mix, ranges, span_hashes, text_slices, word_spans

UNKNOWN = "und"
BUCKETS = 1 << 15
EDGE = 0x20
SEGMENT = 32

IS_LETTER = np.zeros(256, dtype=bool)
IS_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass(frozen=True)
class LanguageModel:
    """Languages, feature weights (bucket x language) and log transition weights (from x to)."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of features per word, and all their buckets: 2- to 4-grams of its bytes with edges, and the word."""
    data = LOWER[np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8)].astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 2) - lengths - 1  # the edge before each word
    grams, counts = [], []
    for size in (2, 3, 4):
        hashes = np.full(len(data) - size + 1, size, np.uint64)
        for k in range(size):
            hashes = hashes * np.uint64(0x100000001B3) ^ data[k : len(data) - size + 1 + k]
        counts.append(np.maximum(lengths + 3 - size, 0))
        grams.append(mix(hashes))
    whole = mix(span_hashes(data.astype(np.uint8), starts + 1, starts + 1 + lengths) + np.uint64(1))
    total = sum(counts) + 1
    at = np.cumsum(total) - total
    features = np.zeros(int(total.sum()), np.int64)
    for gram, count in zip(grams, counts, strict=True):
        features[ranges(at, count)] = gram[ranges(starts, count)] % np.uint64(BUCKETS)
        at = at + count
    features[at] = whole % np.uint64(BUCKETS)
    return total, features


def emission_scores(words: list[bytes], weights: np.ndarray) -> np.ndarray:
    """A row of language scores for every word."""
    if not words:
        return np.zeros((0, weights.shape[1]))
    counts, features = word_features(words)
    return np.add.reduceat(weights[features], np.cumsum(counts) - counts, axis=0)


def word_probabilities(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    `scores` holds a row per word and `first` the first word of each text.  Gives each
    word's language probabilities and the expected transitions, summed.  Texts are cut into short segments,
    whose transfer matrices link them exactly; all segments then run side by side.
    """
    words, languages = scores.shape
    step = np.exp(transitions - transitions.max())
    lengths = np.diff(first)
    segments = -(-lengths // SEGMENT)
    text = np.repeat(np.arange(len(lengths)), segments)
    rank = ranges(np.zeros(len(lengths), np.int64), segments)
    begin = first[:-1][text] + rank * SEGMENT
    at = begin[:, None] + np.arange(SEGMENT)
    inside = at < first[1:][text][:, None]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))[np.minimum(at, max(words - 1, 0))]

    transfer = np.broadcast_to(np.eye(languages), (len(begin), languages, languages))
    for t in range(SEGMENT):
        moved = transfer @ step * emit[:, t, None, :]
        moved /= moved.sum(axis=(1, 2), keepdims=True)
        transfer = np.where(inside[:, t, None, None], moved, transfer)

    entering = np.full((len(begin), languages), 1.0 / languages)
    leaving = np.ones((len(begin), languages))
    last = np.cumsum(segments) - 1
    for r in range(1, int(segments.max(initial=0))):
        some = (last - segments + 1 + r)[segments > r]
        entering[some] = _scaled(np.einsum("si,sij->sj", entering[some - 1], transfer[some - 1]))
        some = (last - r)[segments > r]
        leaving[some] = _scaled(np.einsum("sij,sj->si", transfer[some + 1], leaving[some + 1]))

    forward = np.empty_like(emit)
    state = entering
    for t in range(SEGMENT):
        state = np.where(inside[:, t, None], _scaled(state @ step * emit[:, t]), state)
        forward[:, t] = state
    result, moves = np.empty_like(emit), np.zeros_like(step)
    after = leaving
    for t in reversed(range(SEGMENT)):
        result[:, t] = _scaled(forward[:, t] * after)
        ahead = emit[:, t] * after
        before = forward[:, t - 1] if t else entering
        pairs = before[:, :, None] * step * ahead[:, None, :]
        moves += (pairs / pairs.sum(axis=(1, 2), keepdims=True))[inside[:, t]].sum(axis=0)
        after = np.where(inside[:, t, None], _scaled(ahead @ step.T), after)
    return result[inside], moves


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def fit_language_model(examples: list[tuple[str, str]], rounds: int = 30, stretch: int = 12, rate: float = 0.3) -> LanguageModel:
    """Fit the field to labelled texts by full-batch gradient steps scaled per weight.

    Stretches of `stretch` words from texts of all languages are laid in turn into longer chains, so that
    the transitions see both staying and switching.
    """
    languages = tuple(sorted({label for label, _ in examples}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    pieces = []
    for label, text in examples:
        found = text.encode().split()
        pieces += [(languages.index(label), found[a : a + stretch]) for a in range(0, len(found), stretch)]
    order = np.random.default_rng(1).permutation(len(pieces))
    words, truth, first = [], [], [0]
    for place, piece in enumerate(order):
        language, found = pieces[piece]
        words += found
        truth += [language] * len(found)
        if place % 5 == 4:
            first.append(len(words))
    if first[-1] < len(words):
        first.append(len(words))
    size, truth, first = len(languages), np.array(truth, np.int64), np.array(first)
    weights, transitions = np.zeros((BUCKETS, size)), np.zeros((size, size))
    if not words:
        return LanguageModel(languages, weights, transitions)
    counts, features = word_features(words)
    starts, owner = np.cumsum(counts) - counts, np.repeat(np.arange(len(words)), counts)
    inner = np.setdiff1d(np.arange(len(words)), first)
    seen = np.zeros((size, size))
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    heads = np.bincount(truth[first[:-1]], minlength=size)
    seen += heads / size  # a text's first word comes from any language alike
    power, power_moves = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        likely, moves = word_probabilities(np.add.reduceat(weights[features], starts, axis=0), first, transitions)
        error = -likely
        error[np.arange(len(words)), truth] += 1
        slope = np.stack([np.bincount(features, error[owner, k], BUCKETS) for k in range(size)], axis=1) - 0.5 * weights
        power += slope**2
        weights += rate * slope / np.sqrt(power)
        slope = seen - moves - transitions
        power_moves += slope**2
        transitions += rate * slope / np.sqrt(power_moves)
    return LanguageModel(languages, weights, transitions)


class Predictor:
    """Language and score of Arrow string arrays; one per task."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._words = SpanCache(self._score_words, np.float32)

    def _score_words(self, spans: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        scores = emission_scores(spans, self._model.weights)
        return np.full(len(spans), scores.shape[1]), scores.astype(np.float32).ravel()

    def __call__(self, texts: pa.Array) -> Iterator[tuple[str, float]]:
        size = len(self._model.languages)
        for _, data, offsets in text_slices(texts):
            starts, ends, first = word_spans(data, offsets)
            letters = np.diff(np.concatenate(([0], np.cumsum(IS_LETTER[data])))[offsets]) > 0
            for row in np.flatnonzero(~letters):
                letters[row] = any(c.isalpha() for c in data[offsets[row] : offsets[row + 1]].tobytes().decode())
            if not size or not len(starts):
                yield from [(UNKNOWN, 0.0)] * len(letters)
                continue
            _, scores = self._words.runs(self._words.rows(span_hashes(data, starts, ends), data, starts, ends))
            likely, _ = word_probabilities(scores.reshape(-1, size).astype(float), first, self._model.transitions)
            sums = np.vstack((np.zeros(size), np.cumsum(likely, axis=0)))
            mean = np.diff(sums[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
            best = mean.argmax(axis=1)
            for known, row, k in zip(letters.tolist(), mean, best.tolist(), strict=True):
                yield (self._model.languages[k], float(np.clip(row[k], 0, 1))) if known else (UNKNOWN, 0.0)


def learn_languages(documents: DataFrame, per_language: int = 100) -> LanguageModel:
    """Fit on at most `per_language` whole documents (doc_id, text, lang) per language.

    Rows with a null in one of these columns are left out.
    """
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    labels = documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    return fit_language_model(labelled_texts(texts, labels, per_language))


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """struct<lang_pred, score> of each whole text: the language with the highest mean word probability.

    A text that is null or has no letter is `und` with score 0, and so is every text
    if the model has seen no language.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = Predictor(model)
        for texts in batches:
            names, scores = zip(*predictor(texts), strict=True) if len(texts) else ((), ())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])
        del predictor
        release_memory()

    return F.arrow_udf(run, "struct<lang_pred string, score double>")(text)
