"""Exact similarity join of documents on word n-grams (Jaccard), with their connected groups.

Tokens stand in one order that puts frequent ones last, and each set indexes the first of them, its prefix.
A rare token is indexed by itself.  Frequent tokens are spread over buckets, and every two of one bucket are indexed as a
combination, which far fewer documents share.  A prefix is extended until a linked set, which lacks
few tokens, must share a rare token or a whole combination with it.

Documents that share an index key are candidates and are verified.  Keys of very many documents (near copies of one text)
are not expanded into pairs: each document is compared with a few drawn ones, which joins nearly all of them,
and only those left over meet the others, in blocks of bounded size.  Copies of a set are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.components import smallest_reachable
from cardlens.llm.membership import KeyFilter
from cardlens.llm.worker_memory import release_memory
from cardlens.llm.words import mix, run_hashes, span_hashes, text_slices, window_hashes, word_spans
from cardlens.plans.workspace import write_and_reload

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
TOKEN_BYTES = 6  # of each 8-byte hash; two sets are compared on these

BROADCAST_PAIRS = 500_000  # two numbers each: at most 8 MB; more pairs are joined by a shuffle
DRAWS = 4  # comparisons per document before the left-over ones of a large group meet all others


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least percent / 100, in whole numbers."""

    percent: int

    def linked(self, common, one, other):
        return 100 * common >= self.percent * (one + other - common)

    def least(self, size: int) -> int:
        """Tokens that a set has in common with any linked set, at least; also the linked set's least size."""
        return -(-size * self.percent // 100)


@dataclass(frozen=True)
class IndexKeys:
    """The index keys of one set: even ones are rare tokens, odd ones combinations of frequent tokens."""

    keys: np.ndarray
    frequent: int  # frequent tokens in the prefix
    behind: int  # tokens behind the prefix


def _size_class(size: int) -> int:
    """Sizes 1-3, 4-15, 16-63, ...: larger sets spread their frequent tokens over more buckets."""
    return (size.bit_length() - 1) // 2


def _combinations(tokens: np.ndarray, buckets: np.ndarray, salt: int) -> np.ndarray:
    """A key for every two tokens of one bucket."""
    order = np.argsort(buckets, kind="stable")
    tokens, buckets, found = tokens[order], buckets[order], []
    for step in range(1, len(tokens)):
        first = np.flatnonzero(buckets[step:] == buckets[:-step])
        if not len(first):
            break
        found.append(mix(tokens[first] + mix(tokens[first + step] + np.uint64(salt))))
    return np.concatenate(found) if found else tokens[:0]


def index_keys(tokens: np.ndarray, is_frequent: np.ndarray, threshold: Threshold, spare: int) -> IndexKeys:
    """Keys of which any two linked sets have one in common; tokens are sorted and distinct.

    A linked set lacks at most size - least of the tokens.  Each lacking token spoils one rare token, or takes one from a
    bucket, which still gives a combination while two are left.  So the prefix needs one more than that,
    a bucket's first token not counted.  `spare` (1 or more) extends it further, which makes candidates fewer.
    """
    size, least = len(tokens), threshold.least(len(tokens))
    rare, frequent = tokens[~is_frequent], tokens[is_frequent]
    needed = size - least + spare
    single = rare[:needed] & ~np.uint64(1)
    missing = needed - len(single)
    if not missing or not len(frequent):
        return IndexKeys(single, 0, size - len(single))
    spread, length = {}, 0
    # linked sets of two size classes meet in the lower one
    for size_class in range(_size_class(least), _size_class(size) + 1):
        smallest = 4**size_class
        count = min(smallest // 2, threshold.least(smallest) - 1)
        counted = np.ones(len(frequent), np.int64)
        if count > 0:
            spread[size_class] = mix(frequent) % np.uint64(count)
            counted[np.unique(spread[size_class], return_index=True)[1]] = 0
        else:
            spread[size_class] = None
        length = max(length, min(int(np.searchsorted(np.cumsum(counted), missing)) + 1, len(frequent)))
    frequent = frequent[:length]
    combined = [
        mix(frequent) if buckets is None else _combinations(frequent, buckets[:length], size_class)
        for size_class, buckets in spread.items()
    ]
    return IndexKeys(np.concatenate([single, *(keys | np.uint64(1) for keys in combined)]), length, size - len(single) - length)


def shingle_sets(texts: pa.Array, ids: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """(id, sorted distinct hashes of its runs of `size` words, A-Z lower-cased); a shorter text is one run."""
    for row, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        windows = window_hashes(hashes, size)
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            if b - a >= size:
                yield ids[row + k], np.unique(windows[a : b - size + 1])
            else:
                yield ids[row + k], run_hashes(hashes, np.array([a]), np.array([b])) if b > a else hashes[:0]


def _scan(documents: DataFrame, size: int, rows, schema: str, chosen=None) -> DataFrame:
    """Apply `rows` (id, set) -> column arrays to every document, and gather its results in batches.

    With `chosen` (ids -> flags), only the flagged documents' texts are read.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            if chosen:
                flags = chosen(ids)
                batch, ids = batch.filter(pa.array(flags)), ids[flags]
            waiting, held = [], 0
            for doc_id, tokens in shingle_sets(batch.column(1), ids, size):
                waiting.append(rows(int(doc_id), tokens))
                held += len(tokens)
                if held > 1 << 19:
                    yield _joined(waiting, names)
                    waiting, held = [], 0
            if waiting:
                yield _joined(waiting, names)
        release_memory()

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    return texts.mapInArrow(run, schema)


def _joined(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = []
    for values in zip(*parts, strict=True):
        if isinstance(values[0], bytes):
            columns.append(pa.array(values, pa.binary()))
        else:
            joined = np.concatenate(values)
            columns.append(pa.array(joined.view(np.int64) if joined.dtype == np.uint64 else joined.astype(np.int64)))
    return pa.RecordBatch.from_arrays(columns, names)


def _pack(tokens: np.ndarray) -> bytes:
    return (tokens >> np.uint64(64 - 8 * TOKEN_BYTES)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // TOKEN_BYTES, 8), np.uint8)
    wide[:, :TOKEN_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, TOKEN_BYTES)
    return wide.view("<u8")[:, 0]


def common_tokens(one: pa.Array, other: pa.Array) -> pa.Array:
    """Size of the intersection of two packed sets, row by row."""
    pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
    return pa.array([len(np.intersect1d(_unpack(a), _unpack(b), assume_unique=True)) for a, b in pairs], pa.int64())


def block_links(ids: np.ndarray, sets: list[np.ndarray], threshold: Threshold) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is linked among the given sets: at most one less than there are sets."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)), np.float32)
    shared = np.flatnonzero(found > 1)
    column = np.full(len(found), -1)
    column[shared] = np.arange(len(shared))
    column = column[token]
    order = np.argsort(column, kind="stable")
    order = order[np.searchsorted(column[order], 0) :]
    for a in range(0, len(shared), 2048):
        part = order[slice(*np.searchsorted(column[order], (a, a + 2048)))]
        block = np.zeros((len(sets), min(2048, len(shared) - a)), np.float32)
        block[owner[part], column[part] - a] = 1
        common += block @ block.T
    linked = threshold.linked(common.astype(np.int64), sizes[:, None], sizes[None, :])
    waiting = set(range(len(sets)))
    while waiting:
        reached = [waiting.pop()]
        while reached:
            node = reached.pop()
            for near in [k for k in np.flatnonzero(linked[node]).tolist() if k in waiting]:
                waiting.discard(near)
                reached.append(near)
                yield int(ids[node]), int(ids[near])


def _likely_pairs(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Pairs of nodes (a, b) that share an index key and whose prefixes leave them a chance to link."""
    p = threshold.percent
    near = f"100 * least(x.size, y.size) >= {p} * greatest(x.size, y.size)"
    pairs = (
        entries.groupBy("key").agg(F.collect_set(F.struct("node", "size", "uncounted", "behind")).alias("nodes")).filter(F.size("nodes") > 1)
        .select("key", F.explode("nodes").alias("x"), "nodes")
        .select("key", "x", F.explode(F.expr(f"filter(nodes, y -> y.node > x.node and {near})")).alias("y"))
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .agg(
            F.sum(F.expr("1 - (key & 1)")).alias("rare"), F.first(F.least("x.uncounted", "y.uncounted")).alias("uncounted"),
            F.first(F.greatest("x.behind", "y.behind")).alias("behind"), F.first(F.expr("x.size + y.size")).alias("sizes"),
        )
    )
    return pairs.filter((100 + p) * (F.col("rare") + F.col("uncounted") + F.col("behind")) >= p * F.col("sizes")).select("a", "b")


def _drawn_pairs(crowded: DataFrame) -> DataFrame:
    """Compare each node of a crowded key with a few drawn ones: (a, b).

    Every key draws one of its nodes, and every node takes the keys that come first in DRAWS shuffled orders,
    so that similar nodes mostly meet the same few others.
    """
    drawn = crowded.groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("other"))
    firsts = [F.min_by("other", F.xxhash64("key", F.lit(n))) for n in range(DRAWS)]
    met = crowded.join(drawn, "key").groupBy("node").agg(F.array(*firsts).alias("others")).select("node", F.explode("others").alias("other"))
    return met.filter("node <> other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _pair_links(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """The pairs (a, b) that do link; sets has node and tokens."""
    count = F.arrow_udf(lambda one, other: common_tokens(one, other), "long")
    few = pairs.count() <= BROADCAST_PAIRS
    joined = (F.broadcast(pairs) if few else pairs).join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens")), "b"
    )
    sizes = [(F.length(name) / TOKEN_BYTES).cast("long").alias(size) for name, size in (("a_tokens", "a_size"), ("b_tokens", "b_size"))]
    verified = joined.select("a", "b", *sizes, count("a_tokens", "b_tokens").alias("both"))
    return verified.filter(threshold.linked(F.col("both"), F.col("a_size"), F.col("b_size"))).select("a", "b")


def _left_over_links(crowded: DataFrame, links: DataFrame, sets: DataFrame, threshold: Threshold, block: int) -> DataFrame:
    """Links that, with the known ones, connect whatever is linked among nodes of a crowded key.

    Keys with common nodes form a family.  Its largest group by known links needs no comparison within
    itself; all other nodes are compared with each other and with that group.
    """
    first = crowded.groupBy("key").agg(F.min("node").alias("first"))
    families = smallest_reachable(crowded.join(first, "key").select("node", "first").distinct())
    known = smallest_reachable(links).withColumnRenamed("root", "known")
    members = families.join(known, "node", "left").withColumn("known", F.coalesce("known", "node"))
    largest = (
        members.groupBy("root", "known").agg(F.count("*").alias("nodes"))
        .groupBy("root").agg(F.max_by("known", F.struct("nodes", "known")).alias("largest"), F.max("nodes").alias("joined"), F.sum("nodes").alias("nodes"))
        .filter("nodes > joined")
        .select("root", "largest", F.expr(f"ceil((nodes - joined) / {block})").alias("left_blocks"), F.expr(f"ceil(joined / {block})").alias("joined_blocks"))
    )
    # blocks of left-over nodes come first; each meets every block, the others meet only those
    is_left = F.col("known") != F.col("largest")
    spread = F.when(is_left, F.pmod(F.xxhash64("node"), "left_blocks")).otherwise(F.col("left_blocks") + F.pmod(F.xxhash64("node"), "joined_blocks"))
    met = F.col("left_blocks") + F.when(is_left, F.col("joined_blocks")).otherwise(0)
    placed = (
        members.join(largest, "root").withColumn("own", spread).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), met - 1)))
        .select("root", "node", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    )

    def run(table: pa.Table) -> pa.Table:
        found = list(block_links(table["node"].to_numpy(), [_unpack(t.as_py()) for t in table["tokens"]], threshold))
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return placed.join(sets, "node").groupBy("root", "row", "column").applyInArrow(run, "a long, b long")


def similar_groups(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80, frequent: int = 64, sampled: int = 16, block: int = 512,
    spare: int = 3,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document (doc_id, text).

    Documents link when the Jaccard similarity of their sets of `shingle_words` consecutive words is at least
    percent / 100; component_id is the smallest doc_id that links reach.  A text with fewer words is one
    shingle; one without words is empty and links with nothing.  Rows with a null doc_id are left out; rows
    that share a doc_id count as one document, linked with whatever any of them resembles.

    One in `sampled` documents shows which tokens are frequent.  Combinations in over `frequent` documents, and single
    tokens in over four times as many, are crowded keys.  Prefixes hold `spare` tokens more than exactness
    needs, less one.  All of these only steer the work: the result is exact for any value.
    """
    threshold = Threshold(percent)

    def digest(doc_id: int, tokens: np.ndarray) -> tuple:
        key = run_hashes(tokens, np.array([0]), np.array([len(tokens)]))
        return np.array([doc_id]), key, np.array([len(tokens)])

    keys = write_and_reload(_scan(documents, shingle_words, digest, "doc_id long, key long, size long"), "shingle-keys")
    nodes = keys.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("node"))
    context = documents.sparkSession.sparkContext
    chosen = context.broadcast(KeyFilter.of(nodes, "node"))  # one document per distinct set

    def is_node(ids: np.ndarray) -> np.ndarray:
        return chosen.value.has(ids.view(np.uint64))

    def is_sampled(ids: np.ndarray) -> np.ndarray:
        return is_node(ids) & (mix(ids.view(np.uint64)) % np.uint64(sampled) == 0)

    sample = _scan(documents, shingle_words, lambda _, tokens: (tokens,), "token long", is_sampled)
    usual = context.broadcast(KeyFilter.of(sample.groupBy("token").count().filter("count >= 4"), "token"))

    def indexed(tokens: np.ndarray) -> IndexKeys:
        return index_keys(tokens, usual.value.has(tokens), threshold, spare) if len(tokens) else IndexKeys(tokens, 0, 0)

    all_keys = _scan(documents, shingle_words, lambda _, tokens: (indexed(tokens).keys,), "key long", is_node)
    counts = write_and_reload(all_keys.groupBy("key").count().filter("count > 1"), "shared-keys")
    crowded_keys = counts.filter(f"count > if(key & 1 = 1, {frequent}, {4 * frequent})").select("key")
    shared = context.broadcast(KeyFilter.of(counts, "key"))
    many = context.broadcast(KeyFilter.of(crowded_keys, "key"))

    def index(doc_id: int, tokens: np.ndarray) -> tuple:
        found = indexed(tokens)
        own = found.keys[shared.value.has(found.keys)]
        crowded = many.value.has(own)
        uncounted = found.frequent + (crowded & (own & np.uint64(1) == 0)).sum()
        n = len(own)
        return own, np.full(n, doc_id), np.full(n, len(tokens)), np.full(n, uncounted), np.full(n, found.behind), crowded

    columns = "key long, node long, size long, uncounted long, behind long, is_crowded long"
    entries = write_and_reload(_scan(documents, shingle_words, index, columns, is_node), "key-index")
    flagged = entries.filter("is_crowded = 1")  # by a filter that also flags some other keys
    crowded = write_and_reload(flagged.join(crowded_keys, "key", "left_semi").select("key", "node"), "crowded-keys")
    paired = entries.filter("is_crowded = 0").union(flagged.join(crowded_keys, "key", "left_anti").select(*entries.columns))
    pairs = write_and_reload(_likely_pairs(paired, threshold).union(_drawn_pairs(crowded)).distinct(), "likely-pairs")
    members = crowded.select("node").union(pairs.select("a")).union(pairs.select("b")).distinct()
    compared = context.broadcast(KeyFilter.of(members, "node"))
    sets = _scan(
        documents, shingle_words, lambda doc_id, tokens: (np.array([doc_id]), _pack(tokens)), "node long, tokens binary",
        lambda ids: compared.value.has(ids.view(np.uint64)),
    )
    links = write_and_reload(_pair_links(pairs, sets, threshold), "similar-pairs")
    groups = smallest_reachable(links.union(_left_over_links(crowded, links, sets, threshold, block)))
    return (
        keys.join(nodes, "key", "left").join(groups, "node", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.coalesce("root", "node")).otherwise(F.col("doc_id")).alias("component_id"))
    )
