"""Silent customers and re-identification risk on hand-built rows."""

import datetime as dt
from collections import defaultdict

from cardlens.operators import disclosure, silence
from cardlens.operators.merchants import canonical_name


def test_silence_is_compared_with_the_longest_gap(spark):
    days = {
        "a": ["2025-12-01", "2025-12-11", "2025-12-11", "2026-01-10"],   # silent 15, gap 30
        "b": ["2026-01-01", "2026-01-05", "2026-02-01", "2026-03-01"],   # silent 20, gap 4, came back
        "c": ["2025-11-20"], "d": ["2025-11-19", "2026-01-26"], "x": ["2026-01-01"], None: ["2026-01-01", None],
    }
    rows = spark.createDataFrame([(c, d) for c, dates in days.items() for d in dates], "customer_id string, day string").selectExpr(
        "customer_id", "cast(day as date) as txn_date")
    people = spark.createDataFrame([(c,) for c in "abcd"], "customer_id string")
    found = silence.disengaging_customers(rows, people)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a", dt.date(2026, 1, 10), 30, 15, False, False),
        ("b", dt.date(2026, 1, 5), 4, 20, True, True),
        ("c", dt.date(2025, 11, 20), None, 66, None, False),
    ]
    assert {r.disengaging: (r.customers, r.returned_share) for r in silence.return_rates(found).collect()} == {
        None: (1, 0.0), False: (1, 0.0), True: (1, 1.0)}


PURCHASES = [
    ("a", "Bangor ME", "SHOP #1", "2026-01-01"), ("b", " bangor me", "Shop #22", "2026-01-01"), ("c", "BANGOR ME", "Cafe", "2026-01-01"),
    ("c", "BANGOR ME", "Cafe", "2026-01-01"), ("d", "Bangor ME", None, "2026-01-01"), ("e", "Bangor ME", "shop", None),
    ("f", "ME", "Shop", "2026-01-01"), ("", "Bangor ME", "Shop", "2026-01-01"), (None, "Bangor ME", "Shop", "2026-01-01"),
    ("g", "Bangor ME", " ", "2026-01-01"),
]
SCHEMA = "customer_id string, city_state string, merchant string, txn_date string"


def test_groups_shrink_with_what_is_known(spark):
    risk = disclosure.reidentification_risk(spark.createDataFrame(PURCHASES, SCHEMA))
    assert {r.customer_id: tuple(r)[1:] for r in risk.collect()} == {
        "a": (6, 3, 2), "b": (6, 3, 2), "c": (6, 1, 1), "d": (6, 6, 6), "e": (6, 3, 3), "g": (6, 6, 6)}
    assert disclosure.singled_out(risk).first().k_merchant == 1 / 6
    assert disclosure.reidentification_risk(spark.createDataFrame([], SCHEMA)).count() == 0


def test_risk_equals_a_plain_count(spark, odd_dir):
    from cardlens.plans.layers import Layers

    silver = Layers(spark, odd_dir).silver_transactions
    groups, places = defaultdict(set), defaultdict(set)
    for r in silver.select("customer_id", "city_state", canonical_name("merchant").alias("name"), "txn_date").collect():
        place = (r.city_state or "").strip(" ").upper()
        if r.customer_id and len(place) > 2:
            known = [(place,)] + [(place, r.name)] * bool(r.name) + [(place, r.name, r.txn_date)] * bool(r.name and r.txn_date)
            for key in known:
                groups[key].add(r.customer_id)
                places[r.customer_id].add(key)
    want = {c: tuple(min(len(groups[k]) for k in keys if len(k) <= level) for level in (1, 2, 3)) for c, keys in places.items()}
    assert {r.customer_id: tuple(r)[1:] for r in disclosure.reidentification_risk(silver).collect()} == want and want
