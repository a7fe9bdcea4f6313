"""Anonymised copies link up, hide every id and leave reports as they were."""

from collections import Counter

import pytest

from cardlens.operators import pseudonyms, transactions
from cardlens.operators.clean import clean_customers, clean_transactions
from cardlens.plans import jobs
from cardlens.plans.layers import Layers
from cardlens.sources.schemas import TRANSACTION_FIELDS

SECRET = b"made up for this test"


def test_equal_ids_get_equal_pseudonyms(spark):
    frame = spark.createDataFrame([(1, "K1", "a"), (2, "K1", None), (3, "k1", "a"), (4, "", ""), (5, None, "K1")], "n int, customer_id string, other string")

    def masked(secret):
        return {r.n: r.customer_id for r in pseudonyms.anonymize(frame, secret).collect()}

    first = masked(SECRET)
    assert first == masked(SECRET) and first[1] == first[2] != first[3] and (first[4], first[5]) == ("", None)
    assert masked(b"another")[1] != first[1]
    copy = pseudonyms.anonymize(frame, SECRET, ("customer_id", "other"), ("n",))
    assert copy.columns == frame.columns and copy.where("n is not null").isEmpty()
    assert {r.other for r in copy.collect()} >= {first[1]}
    assert SECRET.decode() not in copy._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_copies_keep_all_other_values_and_reports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    copy = jobs.anonymize_tables(spark, folder, SECRET)
    tables = Layers(spark, folder).tables
    original = tables.card_transactions()
    kept = [c for c in TRANSACTION_FIELDS if c not in ("address", "customer_id", "txn_number")]
    assert copy.columns == list(TRANSACTION_FIELDS)
    assert Counter(map(tuple, copy.select(*kept).collect())) == Counter(map(tuple, original.select(*kept).collect()))
    assert pseudonyms.left_over_ids([copy], [original]) == 0
    for report in (transactions.activity_buckets, transactions.transaction_overview):
        assert report(clean_transactions(copy)).collect() == report(clean_transactions(original)).collect()
    people = clean_customers(pseudonyms.anonymize(tables.customer_records(), SECRET))
    linked = clean_transactions(copy).join(people, "customer_id").count()
    assert linked == clean_transactions(original).join(clean_customers(tables.customer_records()), "customer_id").count()


def test_left_over_ids_are_counted(spark):
    frame = spark.createDataFrame([("K1",), ("K2",), ("K2",), ("",), (None,)], "customer_id string")
    assert pseudonyms.left_over_ids([frame], [frame.limit(1), frame]) == 2
