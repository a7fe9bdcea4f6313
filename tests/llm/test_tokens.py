"""Tokenising, packing and text measures against the tokeniser libraries and plain counts."""

import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from cardlens.llm import byte_bpe, fertility, packing
from cardlens.llm.queries import tokenizer_file

PIECES = [" ", "  ", "\n", "\t", " ", "\u0085", "　", "\x1c", "​", "a", "é", "é", "'s", "'LL", "1", "٣", "中", "🙂", "!", "$", "\x00", "İ", "Σ", "the", "<|endoftext|>"]


def odd_texts(count, seed=1):
    """Random mixes of white space, letters, marks and control characters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(count)]


def test_encoding_equals_the_reference_library_and_decodes_back():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [*odd_texts(4000), "word " * 200_000]
    ids = byte_bpe.Encoder(path)(pa.array(texts))
    assert ids.to_pylist() == [plain.encode_ordinary(t) for t in texts]
    assert [b.decode() for b in byte_bpe.decode_ids(ids, path).to_pylist()] == texts


def test_offsets_cover_split_characters():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = byte_bpe.Encoder(path)(pa.array(["a 🙂b"])).to_pylist()[0]
    offsets = byte_bpe.character_offsets(ids, path)
    assert offsets[0] == (0, 1) and offsets[-1] == (3, 4)
    assert all(a < b for a, b in offsets)


def test_encode_and_decode_columns_take_nulls(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    frame = spark.createDataFrame([(1, None), (2, ""), (3, "hé")], "id int, text string").withColumn("ids", byte_bpe.encode("text", path))
    rows = frame.withColumn("back", byte_bpe.decode("ids", path)).orderBy("id").collect()
    assert [(len(r.ids) > 0, bytes(r.back).decode()) for r in rows] == [(False, ""), (False, ""), (True, "hé")]


@pytest.mark.parametrize("capacity", [5, 16, 32])
def test_window_is_filled_as_well_as_any_choice(capacity):
    rng = random.Random(capacity)
    for _ in range(300):
        sizes = rng.choices(range(1, 30), k=rng.randint(0, 8))
        found = packing.fill_window(dict(Counter(sizes)), capacity)
        fitting = [s for s in sizes if s <= capacity]
        assert not Counter(found) - Counter(sizes)
        if not fitting:
            assert found == []
            continue
        rest = list(sizes)
        rest.remove(max(fitting))
        sums = (max(fitting) + sum(c) for n in range(len(rest) + 1) for c in itertools.combinations(rest, n))
        assert sum(found) == max(s for s in sums if s <= capacity)


def test_pieces_hold_every_token_once_without_padding(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = [None, "", "one two", *odd_texts(150, 2), "long words here " * 3000]
    frame = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, start int").repartition(2)
    rows = packing.pack_documents(frame, path, window=256, pool_rows=20).collect()
    encoder = packing.WordEncoder(path, 1)
    expected = {n: ids.tolist() for n, ids in enumerate(encoder(pa.array(texts, pa.string())))}
    for n, text in enumerate(texts):
        assert expected[n] == [*encoder._tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    found, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert found == expected
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    totals = Counter(sum(n for _, n in parts) for parts in sequences.values())
    assert all(t <= 256 for t in totals) and sum(n for t, n in totals.items() if t & (t - 1)) <= 3


def test_words_are_cut_into_parts_that_encode_alike():
    texts = ["it's 5's x1,y2 (word), word. word;word A1's", "é,e ,'s'red ab", *["".join(random.Random(n).choices("ab'1,é\u0301- s", k=40)) for n in range(500)]]
    column = pa.array(texts)
    encoder = packing.WordEncoder(tokenizer_file("word_bpe_49k.json"), 1)
    for text, ids in zip(texts, encoder(column), strict=True):
        assert ids.tolist() == [*encoder._tokenizer.encode(text, add_special_tokens=False).ids, 1], text
    data, offsets = np.frombuffer(b"word, word. (word) it's12", np.uint8), np.array([0, 25])
    starts, ends, first = packing.word_parts(data, offsets)
    assert [data[a:b].tobytes().decode() for a, b in zip(starts, ends)] == ["word", ",", "word", ".", "(", "word", ")", "it", "'s", "1", "2"]
    assert first.tolist() == [0, 11]


def test_measures_equal_plain_counts():
    rng = random.Random(4)
    texts = ["", " \n ", *odd_texts(300, 5)]
    texts += ["\n".join(" ".join(rng.choices("ab#c", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    counts, _ = fertility.Measurer(tokenizer_file("piece_bpe_32k.model"))(pa.array(texts))
    for text, row in zip(texts, counts.tolist(), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert row[:5] == [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)], repr(text)


def test_verdict_keeps_prose_and_drops_noise(spark):
    rng = random.Random(6)
    common = "the of and to in is that for it with as was on be at by this are from or have an had not which but".split()
    prose = [" ".join(rng.choices(common, k=80)) for _ in range(200)]
    noise = [" ".join(rng.choices(["zq$$", "xj%%"], k=60)) for _ in range(5)]
    rows = [(n, t, None if n % 2 else "en") for n, t in enumerate([None, "too short", *prose, *noise])]
    found = fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model"))
    kept = {r.doc_id: r.kept for r in found.select("doc_id", F.col("kept")).collect()}
    assert not kept[0] and not kept[1] and not any(kept[n] for n in range(202, 207))
    assert sum(kept[n] for n in range(2, 202)) >= 195


def test_few_documents_get_a_verdict_too(spark):
    prose = [
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства.",
        "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση.",
    ]
    rng = random.Random(7)
    noise = [" ".join("".join(rng.choices("zqx$%#|", k=5)) for _ in range(60)) for _ in range(3)]  # made-up symbol noise
    frame = spark.createDataFrame([(n, t, f"l{n % 3}") for n, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    found = fertility.judge(frame, tokenizer_file("piece_bpe_32k.model")).filter("not base_failed")
    assert {r.doc_id: r.kept for r in found.collect()} == {n: n < 3 for n in range(6)}


def test_rare_length_is_held_against_its_language(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices(["ba", "ton", "re", "mi", "sel", "or", "in", "ga"], k=rng.randint(1, 3))) for _ in range(600)]

    def text(length, kinds):  # made-up words, a few of them frequent
        return " ".join(rng.choices(words[:kinds], [1 / (k + 3) for k in range(kinds)], k=length))

    rows = [(n, text(80, 600), "en") for n in range(60)] + [(60, text(900, 600), "en"), (61, text(900, 12), "en")]
    found = fertility.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model"))
    assert {r.doc_id: (r.base_failed, r.kept) for r in found.filter("doc_id >= 60").collect()} == {60: (False, True), 61: (False, False)}


def test_tokenizer_folder_may_be_given():
    assert tokenizer_file("x", "/somewhere") == os.path.join("/somewhere", "x")
