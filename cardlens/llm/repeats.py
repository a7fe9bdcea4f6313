"""Exact removal of long passages that an earlier document already holds: seed and extend.

Every run of `length` words has a seed: the winnowed anchor, the `seed_words`-gram of smallest hash in it.
Equal runs have equal seeds, so documents meet on their anchors.  A match is extended both ways as far as
an anchor rules, by comparing a digest of all words there.  Where documents differ within
that reach, at the edges of a maximal repeat, the runs around the anchor are compared one by
one.  Only the smallest document id per digest moves on, so a passage in many
documents is never turned into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.membership import KeyFilter
from cardlens.llm.worker_memory import release_memory
from cardlens.llm.words import IS_SPACE, ranges, run_hashes, span_hashes, text_slices, window_hashes, word_spans
from cardlens.plans.workspace import write_and_reload

REACHES = "seed long, digest long, doc_id long, start int, runs int"
MATCHES = REACHES + ", body long"
SPANS = "array<struct<start int, runs int>>"


def anchor_reaches(hashes: np.ndarray, first: np.ndarray, length: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its hash, and the first and last start of the runs of `length` words it rules.

    `hashes` has the words of many texts, and `first` the first word of each; no run crosses two texts.
    """
    none = np.zeros(0, np.int64)
    if len(hashes) < length:
        return none.astype(np.uint64), none, none
    seeds = window_hashes(hashes, seed_words)
    choices = np.lib.stride_tricks.sliding_window_view(seeds, length - seed_words + 1)
    texts = np.searchsorted(first, np.arange(len(choices)), "right") - 1
    starts = np.flatnonzero(np.arange(len(choices)) + length <= first[texts + 1])
    if not len(starts):
        return none.astype(np.uint64), none, none
    anchors = starts + choices[starts].argmin(axis=1)
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    return seeds[anchors[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of REACHES, or of MATCHES if `columns` end with the checksum of the text."""
    seed, digest, ids, start, runs, *body = columns
    arrays = [pa.array(seed.view(np.int64)), pa.array(digest.view(np.int64)), pa.array(ids, pa.int64())]
    arrays += [pa.array(start, pa.int32()), pa.array(runs, pa.int32())]
    arrays += [pa.array(checksums, pa.int64()) for checksums in body]
    return pa.RecordBatch.from_arrays(arrays, ["seed", "digest", "doc_id", "start", "runs", "body"][: len(arrays)])


def _reach_rows(batch: pa.RecordBatch, length: int, seed_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: word hashes, first words, first row, and the anchors' hashes, first and last runs."""
    for row, data, offsets in text_slices(batch.column(1)):
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        yield hashes, first, row, *anchor_reaches(hashes, first, length, seed_words)


def repeated_spans(documents: DataFrame, length: int = 50, seed_words: int = 15) -> DataFrame:
    """(doc_id, body, spans): where runs of `length` words start that also start in a document of smaller id.

    Each span stands for `runs` consecutive runs from word `start` on; together the covered words are the maximal repeats.  Documents without any have no row.
    `body` is xxhash64 of the text, which tells documents with a common id apart.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    checked = texts.withColumn("body", F.xxhash64("text"))

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for hashes, first, row, seeds, begin, end in _reach_rows(batch, length, seed_words):
                owner = ids[row + np.searchsorted(first, begin, "right") - 1]
                yield _batch([seeds, run_hashes(hashes, begin, end + length), owner, begin, end - begin + 1])
        release_memory()

    forms = (
        texts.mapInArrow(reaches, REACHES).groupBy("seed", "digest")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    )
    shared = forms.groupBy("seed").agg(F.count("*").alias("forms"), F.min("earliest").alias("a"), F.max("latest").alias("z")).filter("a < z")
    forms = write_and_reload(forms.join(shared.select("seed", "forms"), "seed"), "repeat-forms")
    # whole reaches that several documents have, and the first holder of each reach whose anchor also stands elsewhere
    copied = KeyFilter.of(forms.filter("earliest < latest"), "digest")
    edges = KeyFilter.of(forms.filter("forms > 1"), F.col("digest").bitwiseXOR(F.col("earliest")))
    filters = documents.sparkSession.sparkContext.broadcast((copied, edges))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copied, edges = filters.value
        for batch in batches:
            ids, bodies = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 2))
            for hashes, first, row, seeds, begin, end in _reach_rows(batch, length, seed_words):
                text = np.searchsorted(first, begin, "right") - 1
                owner, body, text_start = ids[row + text], bodies[row + text], first[text]
                digests = run_hashes(hashes, begin, end + length)
                whole = copied.has(digests)
                yield _batch([seeds[whole], digests[whole], owner[whole], (begin - text_start)[whole], (end - begin + 1)[whole], body[whole]])
                open_ = edges.has(digests ^ owner.astype(np.int64).view(np.uint64))
                counts = (end - begin + 1)[open_]
                single = ranges(begin[open_], counts)
                yield _batch([
                    np.repeat(seeds[open_], counts), run_hashes(hashes, single, single + length), np.repeat(owner[open_], counts),
                    single - np.repeat(text_start[open_], counts), np.ones(len(single), np.int64), np.repeat(body[open_], counts),
                ])
        release_memory()

    found = write_and_reload(checked.mapInArrow(matches, MATCHES), "repeat-matches")
    earliest = found.groupBy("seed", "digest").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    later = found.join(earliest.filter("earliest < latest"), ["seed", "digest"]).filter(F.col("doc_id") > F.col("earliest"))
    return later.groupBy("doc_id", "body").agg(F.collect_set(F.struct("start", "runs")).alias("spans"))


def cut_words(texts: pa.Array, spans: pa.Array, length: int) -> pa.StructArray:
    """Each text without the words that its spans cover, each with the white space after it, and the word counts."""
    sizes = np.array(spans.value_lengths().fill_null(0), np.int64)
    flat = spans.flatten()
    start, runs = (np.asarray(flat.field(k), np.int64) for k in (0, 1))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    kept, words, removed = [], [], []
    for row, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        here = (owner >= row) & (owner < row + len(offsets) - 1)
        begin = first[owner[here] - row] + start[here]
        covered = np.zeros(len(starts) + 1, np.int64)
        np.add.at(covered, begin, 1)
        np.subtract.at(covered, begin + runs[here] + length - 1, 1)
        cut = np.cumsum(covered[:-1]) > 0
        until = np.append(starts[1:], len(data))
        until[first[1:][np.diff(first) > 0] - 1] = offsets[1:][np.diff(first) > 0]  # a text's last word reaches to its end
        gone = np.zeros(len(data) + 1, np.int64)
        np.add.at(gone, starts[cut], 1)
        np.subtract.at(gone, until[cut], 1)
        left = np.cumsum(gone[:-1]) == 0
        lengths = np.diff(np.concatenate(([0], np.cumsum(left)))[offsets])
        kept.append((data[left], lengths))
        words.append(np.diff(first))
        removed.append(np.diff(np.concatenate(([0], np.cumsum(cut)))[first]))
    ends = np.concatenate([np.zeros(1, np.int64), *(lengths for _, lengths in kept)]).cumsum()
    data = np.concatenate([np.zeros(0, np.uint8), *(part for part, _ in kept)])
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.string())
    counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in (words, removed)]
    return pa.StructArray.from_arrays([text, *counts], ["text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, length: int = 50, seed_words: int = 15) -> DataFrame:
    """All columns of `documents`, with n_words and n_removed, and `text` without repeated passages.

    A word goes if it lies in a run of `length` words that also starts in a document of smaller doc_id,
    judged on the texts as given; the other words and the white space between them stay.  A null text becomes an empty one;
    rows with a null doc_id lose nothing and count for no other.  Rows that share a doc_id never
    count as earlier than each other, and each loses what its own text repeats.
    """
    spans = repeated_spans(documents, length, seed_words)
    # columns go by their place, so that no name of the input can clash
    places = {name: f"column_{k}" for k, name in enumerate(documents.columns)}
    text, held = F.col(places["text"]).cast("string"), documents.toDF(*places.values())

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield cut_words(texts, found, length)

    cut = F.arrow_udf(run, "struct<text string, n_words long, n_removed long>")(text, "spans")
    same = (F.col(places["doc_id"]) == F.col("doc_id")) & (F.xxhash64(text) == F.col("body"))
    others = [F.col(place).alias(name) for name, place in places.items() if name not in ("text", "n_words", "n_removed")]
    joined = held.join(spans.hint("shuffle_hash"), same, "left").select(*places.values(), cut.alias("found"))
    return joined.select(*others, "found.*")
