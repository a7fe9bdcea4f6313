"""Passage removal and the similarity join against plain versions on small invented texts."""

import random

import numpy as np
import pytest

from cardlens.llm import jaccard_join, repeats
from tests.llm import brute_force

SCHEMA = "doc_id long, text string"


def passage_rows(seed):
    """Texts spliced from a few passages, with edits, repetition, nulls and loose white space."""
    rng = random.Random(seed)
    passages = [[rng.choice(["a", "b", "c", "ü", "dd"]) for _ in range(120)] for _ in range(4)]
    rows = []
    for doc_id in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            passage, at = rng.choice(passages), rng.randrange(90)
            words += passage[at : at + rng.randint(1, 60)] + [f"x{rng.randrange(9)}"] * (rng.random() < 0.3)
        if rng.random() < 0.1:
            words = ["z"] * rng.randint(10, 60)
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words) + rng.choice(["", " ", "\n"]) if doc_id % 37 else None))
    return rows


@pytest.mark.parametrize("seed, length, seed_words", [(1, 20, 6), (2, 20, 20), (3, 12, 3)])
def test_removed_words_are_those_of_earlier_documents(spark, seed, length, seed_words):
    rows = passage_rows(seed)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in repeats.remove_repeats(frame, length, seed_words).collect()}
    assert found == brute_force.keep_unrepeated(rows, length)


def test_text_without_repeats_keeps_its_layout_and_other_columns(spark):
    frame = spark.createDataFrame([(1, " a\n\n b ", 5, "x"), (None, "c d", 6, None)], SCHEMA + ", n_words int, spans string")
    found = repeats.remove_repeats(frame).orderBy("doc_id").collect()
    assert [(r.doc_id, r.text, r.n_words, r.n_removed, r.spans) for r in found] == [(None, "c d", 2, 0, None), (1, " a\n\n b ", 2, 0, "x")]


def test_documents_with_a_common_id_and_names_of_own_columns(spark):
    passage, other = " ".join(f"p{n}" for n in range(30)), " ".join(f"q{n}" for n in range(10))
    rows = [(1, passage), (2, f"{other} {passage} end"), (2, "short"), (2, passage), (3, passage), (3, passage)]
    names = ["found", "spans", "body", "cut", "repeat_spans", "column_0"]
    frame = spark.createDataFrame([(*row, *range(6)) for row in rows], SCHEMA + "".join(f", {name} int" for name in names))
    cut = repeats.remove_repeats(frame, 20, 6)
    assert cut.columns == ["doc_id", *names, "text", "n_words", "n_removed"]
    assert sorted((r.doc_id, r.text.strip(), r.column_0) for r in cut.collect()) == [
        (1, passage, 5), (2, "", 5), (2, f"{other} end", 5), (2, "short", 5), (3, "", 5), (3, "", 5)]


def near_copies(seed):
    """Edited copies of a few texts, some with a common part and own words, and empty or tiny ones."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(4000)}" for _ in range(rng.randint(3, 80))] for _ in range(10)]
    rows = []
    for n in range(250):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"E{rng.randrange(99)}"
        words += [f"t{rng.randrange(900)}" for _ in range(rng.randint(0, 12) if rng.random() < 0.3 else 0)]
        rows.append((n * 7 % 1009, " ".join(words) if n % 41 else rng.choice([None, "", " ", "Hi hi"])))
    return rows


@pytest.mark.parametrize("seed, limits", [(1, {"frequent": 2, "sampled": 1, "block": 4}), (2, {}), (3, {"frequent": 3, "sampled": 2, "spare": 1, "block": 9})])
def test_groups_of_similar_documents_are_exact(spark, seed, limits):
    rows = near_copies(seed)
    found = jaccard_join.similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), **limits)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force.similar_groups(rows)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_linked_sets_share_an_index_key(percent):
    rng, threshold, linked = np.random.default_rng(percent), jaccard_join.Threshold(percent), 0
    for _ in range(3000):
        one = rng.integers(0, 1 << 63, rng.integers(1, 90), dtype=np.uint64)
        kept = one[rng.random(len(one)) < rng.choice([0.7, 0.9, 1])]
        other = np.concatenate((kept, rng.integers(0, 1 << 63, rng.integers(0, 8), dtype=np.uint64)))
        one, other = np.unique(one), np.unique(other)
        if not len(other) or not threshold.linked(len(np.intersect1d(one, other)), len(one), len(other)):
            continue
        linked += 1
        share = rng.choice([0, 1, 3, 4])  # quarters of all tokens that are frequent
        found = [jaccard_join.index_keys(s, s >> np.uint64(7) & np.uint64(3) < share, threshold, 1).keys for s in (one, other)]
        assert len(np.intersect1d(*found))
    assert linked > 200


def test_dedup_of_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeats.remove_repeats(empty).count() == 0
    assert jaccard_join.similar_groups(empty).count() == 0
