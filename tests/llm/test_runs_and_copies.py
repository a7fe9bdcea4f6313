"""Periodic runs, exact copies and the filter audit against plain versions on small invented texts."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pytest

from cardlens.llm import exact_copies, filter_audit, periodic_runs
from tests.llm import brute_force


def looping_text(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        unit = [rng.choice(["a", "b", "cc", "ü"]) for _ in range(rng.randint(1, 7))]
        words += (unit * 12)[: rng.randint(1, 60)]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("seed", range(4))
def test_runs_and_collapsed_texts_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = [looping_text(rng) for _ in range(150)] + [None, "", " \n", "a", "a " * 6, "a a " * 5, "x " * 5, ("p q " * 900) + "r"]
    rows = list(enumerate(texts))
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = frame.select("doc_id", periodic_runs.collapse_runs("text").alias("r")).collect()
    assert {r.doc_id: ([tuple(x) for x in r.r.runs], r.r.text) for r in found} == {n: brute_force.collapse_runs(t) for n, t in rows}


def test_one_long_text_and_few_candidates_at_a_time(monkeypatch):
    monkeypatch.setattr(periodic_runs, "CANDIDATES_AT_ONCE", 100)
    words = np.concatenate((np.arange(1, 3000), np.tile(np.arange(5000, 5700), 5), [7], np.full(40_000, 9)))
    text, start, length, period = periodic_runs.find_runs(words, np.array([len(words), 0]))
    assert list(zip(text, start, length, period)) == [(0, 2999, 3500, 700), (0, 6500, 40_000, 1)]


def copied_rows(seed):
    """Copies and near copies that differ at the start, the end, in case or in length, across the block borders."""
    rng = random.Random(seed)
    bases = ["", "x", "É" * 40, "ab" * 32, "ab" * 33, "Long " * 900, "Long " * 30_000]
    rows = []
    for doc_id in range(260):
        text = rng.choice(bases)
        text = rng.choice([text, text, text.upper(), text + "!", "?" + text, text[:-1]])
        rows.append((doc_id * 31 % 257 - 9, text or rng.choice([None, ""])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_copies_are_exact(spark, seed):
    rows = copied_rows(seed)
    found = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force.mark_copies(rows))


def test_copies_with_missing_and_repeated_ids(spark):
    rows = [(None, "a"), (None, "A"), (5, "b"), (5, "B"), (5, "c"), (None, "b"), (1, "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as group", "2 as rest", "3 as size")
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(frame).collect()}
    assert found == {(None, None, 2, True), (5, 5, 4, True), (5, 5, 1, True), (None, 5, 4, False), (1, 5, 4, False)}
    left = exact_copies.drop_copies(frame)
    assert left.columns == frame.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(None, "a"), (None, "A"), (5, "b"), (5, "B"), (5, "c")])


def audit_rows(seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(["one", "TWO", "three", "#4", "five", f"w{n}"]) for n in range(rng.choice([0, 3, 199, 200, 230]))) for _ in range(25)]
    texts += [" ".join(f"w{n}" for n in range(250)), " \n", "", None]
    return [(n, rng.choice(texts), rng.choice(["en", "de", "", None])) for n in range(200)], [(n, rng.randint(0, 1), rng.randint(0, 1)) for n in range(0, 260, 3)]


@pytest.mark.parametrize("seed", [1, 2])
def test_audit_equals_filters_applied_in_every_order(spark, seed):
    documents, labels = audit_rows(seed)
    counts = filter_audit.failure_counts(
        spark.createDataFrame(documents, "doc_id long, text string, lang string").repartition(3),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(r) for r in filter_audit.audit_orders(counts).collect()]
    assert sorted(found) == sorted(brute_force.audit_orders(documents, labels))


def test_shapley_values_are_means_over_all_orders():
    rng = random.Random(3)
    counts = {failed: rng.randint(0, 50) for failed in range(16)}
    removals = filter_audit.coalition_removals(counts, 4)
    sums = [0] * 4
    for order in itertools.permutations(range(4)):
        before = 0
        for i in order:
            sums[i] += removals[before | 1 << i] - removals[before]
            before |= 1 << i
    assert [24 * value for value in filter_audit.shapley_values(removals, 4)] == sums


def test_copies_runs_and_audit_of_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert exact_copies.mark_copies(documents).count() == 0
    assert documents.select(periodic_runs.collapse_runs("text")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(documents, labels)).count() == 0


def test_checksum_is_that_of_the_compared_text(spark):
    (row,) = exact_copies.mark_copies(spark.createDataFrame([(1, "ÄB c")], "doc_id long, text string")).collect()
    assert row.text_sha256 == hashlib.sha256("Äb c".encode()).hexdigest()
