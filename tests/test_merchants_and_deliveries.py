"""Delivered twice, spelled twice: distinct transactions and canonical merchants on hand-built rows."""

import datetime as dt
import random
from collections import Counter

from cardlens.operators import deliveries, merchants
from cardlens.plans import jobs
from cardlens.plans.layers import Layers
from cardlens.sources.schemas import TRANSACTION_FIELDS

SILVER = ", ".join(f"{c} {dict(amount='double', txn_date='date', time_hhmmss='int').get(c, 'string')}" for c in TRANSACTION_FIELDS)
SILVER += ", export_file string, received_at timestamp"


def silver_row(day, file="f1", **changes):
    values = dict.fromkeys(TRANSACTION_FIELDS) | {"amount": 5.0, "txn_number": "1", "merchant": "A"} | changes
    return (*values.values(), file, dt.datetime(2026, 1, day))


def test_only_rows_equal_in_all_fields_are_one_transaction(spark):
    rows = [
        silver_row(3), silver_row(1, "f2"), silver_row(2),            # one transaction, three deliveries
        silver_row(1, merchant="a"), silver_row(1, merchant="A "),    # text is compared exactly
        silver_row(1, address=""), silver_row(1, address=""),         # empty text is not NULL
        silver_row(1, txn_number=None), silver_row(1, txn_number=None, amount=6.0),
    ]
    table = deliveries.deduplicate(spark.createDataFrame(rows, SILVER))
    found = {(r.merchant, r.address, r.txn_number, r.amount): (r.deliveries, r.first_received_at.day, r.last_received_at.day) for r in table.collect()}
    assert found == {
        ("A", None, "1", 5.0): (3, 1, 3), ("a", None, "1", 5.0): (1, 1, 1), ("A ", None, "1", 5.0): (1, 1, 1),
        ("A", "", "1", 5.0): (2, 1, 1), ("A", None, None, 5.0): (1, 1, 1), ("A", None, None, 6.0): (1, 1, 1),
    }
    assert tuple(deliveries.removed_repeats(table).first()) == (9, 6, 3, 15.0)
    assert [tuple(r) for r in deliveries.shared_numbers(table).collect()] == [("1", 4, 20.0)]


def test_merged_histories_equal_one_pass_in_any_order(spark, odd_dir):
    silver = Layers(spark, odd_dir).silver_transactions.collect()
    random.Random(1).shuffle(silver)
    schema = Layers(spark, odd_dir).silver_transactions.schema
    parts = [deliveries.deduplicate(spark.createDataFrame(part, schema)) for part in (silver[:700], silver[500:], [])]
    merged = deliveries.merge_deliveries(deliveries.merge_deliveries(parts[1], parts[2]), parts[0])
    whole = deliveries.deduplicate(spark.createDataFrame(silver + silver[500:700], schema))
    assert Counter(map(tuple, merged.collect())) == Counter(map(tuple, whole.collect()))


def test_deliveries_add_up_and_redelivery_changes_only_history(spark, sf0001):
    table = jobs.deduplicate_transactions(spark, sf0001)
    silver = Layers(spark, sf0001).silver_transactions
    assert table.selectExpr("sum(deliveries)").first()[0] == silver.count()
    again = deliveries.deduplicate(silver.unionByName(silver.where("customer_id is not null")))
    assert again.select(*TRANSACTION_FIELDS).exceptAll(table.select(*TRANSACTION_FIELDS)).isEmpty()
    assert again.count() == table.count()


def test_canonical_names(spark):
    cases = {
        "Pine Market, #12 ": "PINE MARKET", "PINE MARKET": "PINE MARKET", "pine  market\t#7 #8": "PINE MARKET",
        "#12 Pine,Market": "PINE MARKET", "#12, #13": "#12 #13", "Bar #12a": "BAR #12A", "7 Eleven 22": "7 ELEVEN 22",
        "Café  O'Neil & Co.": "CAFÉ O'NEIL & CO.", " ,  ": "", "": "", "Shop #١": "SHOP #١", None: None,
        "a b　c": "A B C", "Straße #1\n": "STRASSE",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "merchant string")
    named = frame.select("merchant", merchants.canonical_name("merchant").alias("name"))
    named = named.select("*", merchants.canonical_name("name").alias("again")).collect()
    assert {r.merchant: r.name for r in named} == cases
    assert all(r.again == r.name for r in named)


def test_merchant_mapping_covers_all_rows_and_its_names_are_stable(spark, sf001):
    mapping = jobs.merchant_normalization(spark, sf001)
    silver = Layers(spark, sf001).silver_transactions.where("merchant is not null")
    assert mapping.selectExpr("sum(txn_count)").first()[0] == silver.count()
    assert mapping.where(merchants.canonical_name("canonical_name") != mapping["canonical_name"]).isEmpty()
    totals = merchants.merchant_totals(silver)
    assert totals.selectExpr("sum(transaction_count)").first()[0] == silver.count()
    assert totals.count() == mapping.select("canonical_name").distinct().count() < mapping.count()


def test_local_merchants_and_their_best_segment(spark):
    rows = [
        ("Pine #1", "Bath ME", "a", "X", 30.0), ("PINE", "bath me ", "b", "Y", 10.0), ("pine", "ME", "b", "Y", 20.0),  # 'ME' alone: no place
        ("Far", "BostonMA", "a", "X", 40.0), ("far #2", "Bath ME", "a", "X", 1.0),
        ("Lost", None, "a", "X", 5.0), (None, "Bath ME", "c", "Y", 4.0), ("#", "BathME", "c", "Y", 6.0), (" ", "BathME", "c", "Y", 4.0),
        ("Tie", "BathME", "a", "X", 76.0), ("Tie", "BathME", "c", "Y", 44.0),
    ]
    scoped = spark.createDataFrame(rows, "merchant string, city_state string, customer_id string, cluster_name string, amount double")
    found = {r.merchant: tuple(r)[1:] for r in merchants.local_merchants(scoped).collect()}
    x, y, everything = 152.0, 88.0, 240.0
    assert found == {
        "PINE": (3, 60.0, 2, "Y", (30 / 60) / (y / everything)),
        "#": (1, 6.0, 1, "Y", 1 / (y / everything)),
        "TIE": (2, 120.0, 2, "X", (76 / 120) / (x / everything)),
    }
    assert all(lift >= 1 for *_, lift in found.values())
