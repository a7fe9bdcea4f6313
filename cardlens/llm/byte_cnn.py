"""Quality classifier: a small convolutional network over the bytes of whole texts.

A text is read in overlapping chunks that cover all of it.  Learned filters slide over each
chunk's embedded bytes, their strongest responses (max-pooling) give the chunk a score, and the mean
over chunks gives the text one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.examples import labelled_texts
from cardlens.llm.words import text_slices

WIDTH = 12
STRIDE = 2
POSITIONS = 256
CHUNK = (POSITIONS - 1) * STRIDE + WIDTH  # bytes read by one chunk; the next begins WIDTH - STRIDE before its end


@dataclass
class ByteNetwork:
    """Byte embedding, filters (WIDTH * embedding x filters) and the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, dimensions: int = 6, filters: int = 24, seed: int = 5) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        shapes = [(256, dimensions), (WIDTH * dimensions, filters), (filters,), (filters,), (1,)]
        scales = [0.5, (WIDTH * dimensions) ** -0.5, 0.0, filters**-0.5, 0.0]
        return cls(*((rng.normal(size=s) * k).astype(np.float32) for s, k in zip(shapes, scales, strict=True)))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.output, self.bias]


def chunk_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of CHUNK bytes per chunk, padded with zeros, and the number of chunks of each text (at least 1)."""
    step = POSITIONS * STRIDE
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-(sizes - WIDTH + STRIDE) // step))
    text = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[:-1][text][:, None] + (place * step)[:, None] + np.arange(CHUNK)
    padded = np.append(data, np.uint8(0))
    return np.where(at < offsets[1:][text][:, None], padded[np.minimum(at, len(data))], np.uint8(0)), counts


def pooled_responses(chunks: np.ndarray, network: ByteNetwork) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strongest response of each filter per chunk, where it was, and the byte windows read."""
    windows = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STRIDE]
    embedded = network.embedding[windows].reshape(-1, network.filters.shape[0])
    responses = (embedded @ network.filters).reshape(len(chunks), POSITIONS, -1)
    best = responses.argmax(axis=1)
    return np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + network.offsets, best, windows


def text_scores(data: np.ndarray, offsets: np.ndarray, network: ByteNetwork, block: int = 256) -> np.ndarray:
    """The probability of label 1 for each text."""
    chunks, counts = chunk_windows(data, offsets)
    hidden = [np.maximum(pooled_responses(chunks[a : a + block], network)[0], 0) for a in range(0, len(chunks), block)]
    logits = np.concatenate(hidden).astype(float) @ network.output + network.bias
    mean = np.add.reduceat(logits, np.cumsum(counts) - counts) / counts
    return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def fit_network(examples: list[tuple[str, str]], rounds: int = 16, batch: int = 24, rate: float = 0.01, drawn: int = 16) -> ByteNetwork:
    """Train on (label "0" or "1", text) by Adam; texts are drawn evenly from both labels.

    A step reads each of its texts in up to `drawn` chunks, drawn anew every time from the whole text.
    """
    network = ByteNetwork.start()
    groups = [[text.encode() for label, text in examples if label == wanted] for wanted in ("0", "1")]
    if not all(groups):
        network.output[:] = 0
        network.bias[:] = 0 if not any(groups) else (-2 if groups[0] else 2)
        return network
    rng = np.random.default_rng(9)
    first = [np.zeros_like(p) for p in network.parameters()]
    second = [np.zeros_like(p) for p in network.parameters()]
    steps = rounds * max(20, 2 * max(map(len, groups)) // batch)
    for step in range(1, steps + 1):
        labels = rng.integers(0, 2, batch)
        texts = [groups[k][rng.integers(len(groups[k]))] for k in labels]
        data = np.frombuffer(b"".join(texts), np.uint8)
        chunks, counts = chunk_windows(data, np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
        if counts.max() > drawn:
            text, first_chunk = np.repeat(np.arange(batch), counts), np.cumsum(counts) - counts
            shuffled = np.lexsort((rng.random(len(chunks)), text))
            chunks = chunks[shuffled[np.arange(len(chunks)) - first_chunk[text] < drawn]]
            counts = np.minimum(counts, drawn)
        hidden, best, windows = pooled_responses(chunks, network)
        active = np.maximum(hidden, 0)
        logits = np.add.reduceat(active @ network.output + network.bias, np.cumsum(counts) - counts) / counts
        error = np.repeat((1 / (1 + np.exp(-logits)) - labels) / counts / batch, counts).astype(np.float32)
        back = error[:, None] * network.output * (hidden > 0)
        read = windows[np.arange(len(chunks))[:, None], best]  # chunk x filter x WIDTH bytes
        embedded = network.embedding[read]
        filters = network.filters.reshape(WIDTH, -1, network.filters.shape[1])
        slope_embedding = np.zeros_like(network.embedding)
        np.add.at(slope_embedding, read, np.einsum("cf,wdf->cfwd", back, filters))
        slopes = [
            slope_embedding,
            np.einsum("cf,cfwd->wdf", back, embedded).reshape(network.filters.shape),
            back.sum(axis=0),
            active.T @ error,
            error.sum(keepdims=True),
        ]
        for value, slope, mean, power in zip(network.parameters(), slopes, first, second, strict=True):
            mean += 0.1 * (slope - mean)
            power += 0.001 * (slope**2 - power)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
    return network


def learn_quality(documents: DataFrame, labels: DataFrame, per_label: int = 600) -> ByteNetwork:
    """Train on at most `per_label` whole documents (doc_id, text) per label (doc_id, quality).

    Quality is 0 or 1; null ones are left out.  With one label only, all scores lean to it;
    with none they are 0.5.
    """
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    marked = labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("string").alias("label"))
    return fit_network(labelled_texts(texts, marked, per_label))


def quality_score(text: Column | str, network: ByteNetwork) -> Column:
    """The probability (double, 0 to 1) of label 1 for each whole text; a null text counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [text_scores(data, offsets, network) for _, data, offsets in text_slices(texts)]
            yield pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return F.arrow_udf(run, "double")(text)
