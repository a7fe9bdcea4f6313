"""Words made to share simple hashes, and credentials without a digit."""

import random

import numpy as np

from cardlens.llm import secrets
from cardlens.llm.words import span_hashes


def test_long_alternating_words_keep_their_own_hashes():
    # the n-th letter tells whether n has an odd number of one bits: such words collide under polynomial hashes modulo 2**64
    one = "".join("ab"[bin(n).count("1") % 2] for n in range(1024))
    data = np.frombuffer((one + one.translate(str.maketrans("ab", "ba")) + one).encode(), np.uint8)
    first, second, third = span_hashes(data, np.array([0, 1024, 2048]), np.array([1024, 2048, 3072])).tolist()
    assert first == third != second


def test_letters_only_credentials_are_found_and_plain_words_are_not(spark):
    rng = random.Random(5)

    def credential():  # an invented format
        return "key-" + "".join(rng.choices("QXZW", k=18))

    plain = ["internationalization", "counterproductive", "straightforwardness", "well-intentioned", "responsibilities"]
    rows = [(n, f"note secret: {credential()} {plain[n % 5]} end") for n in range(200)] + [(200, f"see {credential()} now {plain[1]}")]
    frame = spark.createDataFrame(rows, "id int, text string")
    spans = {r.id: r.s for r in frame.select("id", secrets.secret_spans("text", secrets.learn_formats(frame)).alias("s")).collect()}
    assert [(s.kind, s.start) for s in spans[200]] == [("format", 4)]
    assert all([s.kind for s in spans[n]] == ["assign"] for n in range(200))
