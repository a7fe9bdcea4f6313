"""Operators on small hand-built inputs, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlens.operators import clean, codes, features, segments
from cardlens.sources import export_text
from cardlens.sources.schemas import CUSTOMER_FIELDS

TAIL = "0,POS PURCHASE,DB,Debit Card,000000000001,12.50,2025-11-20,93015,N,K1"


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "line_id long, line string")


def test_export_repair_rules(spark):
    lines = _lines(spark, [
        f"1 Elm,TOWNME,abc,Shop,{TAIL}",                 # 14 pieces: unchanged, even a bad code
        f"Unit 2, Elm,TOWNME,742,Vet, Inc,{TAIL}",        # commas in address and merchant
        f"1 Elm,TOWNME,5411,{TAIL}",                      # 13 pieces: empty merchant
        f"A,B,101,TOWNME,5411,Shop,{TAIL}",              # false anchor at index 2
        f"a,b,c,d,e,f,TOWNME,5411,Shop,{TAIL}",          # anchor only at index 7: rejected
        "   \r",                                          # blank after stripping
        "TRAILER,375 RECORDS",                            # footer: rejected
    ])
    rows = {r.line_id: r for r in export_text.repair_export_lines(lines).collect()}
    assert rows[1].status == "accepted" and rows[1].mcc == "abc" and rows[1].merchant == "Shop"
    assert rows[2].address == "Unit 2, Elm" and rows[2].mcc == "742" and rows[2].merchant == "Vet, Inc"
    assert rows[2].customer_id == "K1" and rows[2].amount == "12.50"
    assert rows[3].status == "accepted" and rows[3].merchant is None and rows[3].mcc == "5411"
    assert rows[4].mcc == "101" and rows[4].city_state == "B" and rows[4].address == "A"
    assert rows[4].merchant == "TOWNME,5411,Shop"
    assert rows[5].status == "rejected"
    assert rows[6].status == "blank"
    assert rows[7].status == "rejected"
    report = export_text.parse_report(lines).first()
    assert (report.parsed, report.failed) == (4, 2)
    assert report.failure_pct == pytest.approx(33.3333)
    assert report.first_reject_ids == [5, 7]
    assert report.first_rejects[1] == "TRAILER,375 RECORDS"


def test_code_label_mining(spark):
    pages = spark.createDataFrame([
        (1, "Tea Rooms\n1234\n1234 Cafes\n5678 Bakeries\n  lower case\n9999"),
        (2, "Note that\n4321\n2222 Quoted – Shop’s\n3333 “Quoted”"),
    ], "page long, text string")
    rows = spark.createDataFrame([
        (2, 1, [" 5678 ", "", "", "Bread Shops", "Y"]),
        (2, 2, ["1111", "", "", "abc"]),
    ], "page long, position int, cells array<string>")
    got = {r.mcc: r.label for r in codes.extract_code_labels(pages, rows).collect()}
    assert got["1234"] == "Tea Rooms"
    assert got["5678"] == "Bakeries"  # page 1 comes before page 2's table row
    assert got["4321"] == "Note that"
    assert got["2222"] == "Quoted - Shop's"
    assert "1111" not in got and "9999" not in got and "3333" not in got


def test_override_always_wins(spark):
    freq = spark.createDataFrame([("742", 3), ("5411", 2), ("12345", 1)], "mcc string, txn_count long")
    mined = spark.createDataFrame([("0742", "Vets"), ("5411", "Grocers")], "mcc string, label string")
    over = spark.createDataFrame([("742", "Veterinary (Revised)")], "mcc string, label string")
    got = {r.mcc: r.label for r in codes.label_codes(freq, mined, over).collect()}
    assert got == {"0742": "Veterinary (Revised)", "5411": "Grocers", "12345": None}


def _bronze_tx(spark, rows):
    cols = ["address", "city_state", "mcc", "merchant", "txn_code", "txn_code_desc", "txn_type",
            "txn_type_desc", "txn_number", "amount", "txn_date", "time_hhmmss", "recurring", "customer_id"]
    full = [tuple(r.get(c) for c in cols) + ("f.csv", dt.datetime(2026, 1, 1)) for r in rows]
    schema = ", ".join(f"{c} string" for c in cols) + ", export_file string, received_at timestamp"
    return spark.createDataFrame(full, schema)


def test_clean_transactions_amounts_codes_dates(spark):
    bronze = _bronze_tx(spark, [
        {"amount": "0", "mcc": "742"}, {"amount": "-5"}, {"amount": "x"}, {"amount": None},
        {"amount": "0.01", "mcc": "742", "txn_date": "2025/11/20", "time_hhmmss": "93015"},
        {"amount": "1d", "mcc": "1"}, {"amount": "NaN"},
        {"amount": "3.50", "mcc": "12345", "txn_date": "11/20/2025"},
        {"amount": "2", "txn_date": "2025-02-30"},
    ])
    rows = clean.clean_transactions(bronze).orderBy("amount").collect()
    assert [r.amount for r in rows] == [0.01, 2.0, 3.5]
    assert rows[0].mcc == "0742" and rows[0].txn_date == dt.date(2025, 11, 20) and rows[0].time_hhmmss == 93015
    assert rows[1].txn_date is None
    assert rows[2].mcc == "1234" and rows[2].txn_date is None


def _customers(spark, rows):
    full = [tuple(r.get(c) for c in CUSTOMER_FIELDS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CUSTOMER_FIELDS))


def test_ambiguous_ids_and_typed_flags(spark):
    bronze = _customers(spark, [
        {"customer_id": "A", "age": "30"}, {"customer_id": "A", "age": "30"},
        {"customer_id": "B", "age": "42.0", "svc_wealth": "Yes", "svc_payroll": "yes",
         "n_loans": "1.0", "customer_since": "2020/01/31", "tenure_years": "42.5"},
        {"customer_id": "", "age": "1"}, {"customer_id": None, "age": "2"},
        {"customer_id": "C", "age": "99999", "svc_wealth": None},
    ])
    rows = {r.customer_id: r for r in clean.clean_customers(bronze).collect()}
    assert set(rows) == {"B", "C"}
    b = rows["B"]
    assert (b.age, b.svc_wealth, b.svc_payroll, b.n_loans, b.tenure_years) == (42, True, False, 1, 43)
    assert b.customer_since == dt.date(2020, 1, 31)
    assert rows["C"].age is None and rows["C"].svc_wealth is None


def _silver(spark, rows):
    data = [(r["customer_id"], r.get("merchant", "M"), r["amount"], r["txn_date"], r.get("mcc", "5411"))
            for r in rows]
    return spark.createDataFrame(data, "customer_id string, merchant string, amount double, txn_date date, mcc string")


def _mart(spark):
    return spark.createDataFrame([("5411", "Grocers", "Grocery")], "mcc string, label string, category string")


def test_month_ratios_and_weekly_rate(spark):
    silver = _silver(spark, [
        {"customer_id": "A", "amount": 10.0, "txn_date": dt.date(2025, 11, 21)},
        {"customer_id": "A", "amount": 30.0, "txn_date": dt.date(2025, 11, 21)},
        {"customer_id": "A", "amount": 30.0, "txn_date": dt.date(2025, 12, 1)},
        {"customer_id": "A", "amount": 30.0, "txn_date": dt.date(2025, 12, 2)},
        {"customer_id": "B", "amount": 5.0, "txn_date": dt.date(2026, 1, 25)},
    ])
    temporal = {r.customer_id: r for r in features.temporal_features(silver).collect()}
    trend = {r.customer_id: r for r in features.trend_features(silver).collect()}
    assert temporal["A"].dec_to_nov_daily_spend_ratio == 0.75
    assert trend["A"].dec_to_nov_avg_amount_ratio == 1.5
    assert temporal["A"].avg_transactions_per_week == 0.42
    assert temporal["B"].dec_to_nov_daily_spend_ratio is None
    assert trend["B"].jan_to_dec_avg_amount_ratio is None


def test_merchant_loyalty_example(spark):
    silver = _silver(spark, [
        {"customer_id": "A", "merchant": "A", "amount": 10.0, "txn_date": dt.date(2025, 12, 1)},
        {"customer_id": "A", "merchant": "A", "amount": 10.0, "txn_date": dt.date(2025, 12, 1)},
        {"customer_id": "A", "merchant": "A", "amount": 10.0, "txn_date": dt.date(2025, 12, 2)},
        {"customer_id": "A", "merchant": "B", "amount": 70.0, "txn_date": dt.date(2025, 12, 3)},
    ])
    r = features.customer_merchant_features(silver).first()
    assert (r.unique_merchants, r.top_merchant_share, r.repeat_merchant_rate,
            r.repeat_transaction_rate, r.avg_visits_per_merchant) == (2, 0.7, 0.5, 0.5, 2.0)


def test_feature_window_includes_last_day_reports_do_not(spark):
    silver = _silver(spark, [{"customer_id": "A", "amount": 5.0, "txn_date": dt.date(2026, 1, 25)}])
    assert features.category_shares(silver, _mart(spark)).count() == 1
    seg = spark.createDataFrame([("A", 0, "X")], "customer_id string, cluster int, cluster_name string")
    full = silver.select(*[F.lit(None).cast("string").alias(c) for c in
                           ("address", "city_state", "txn_code", "txn_code_desc", "txn_type", "txn_type_desc",
                            "txn_number", "recurring", "export_file")],
                         "mcc", "merchant", "amount", "txn_date", F.lit(1).alias("time_hhmmss"), "customer_id",
                         F.lit(None).cast("timestamp").alias("received_at"))
    assert clean.scope_transactions(full, seg).count() == 0


def test_profile_z_scores(spark):
    seg = spark.createDataFrame([("X", 1.0), ("X", 2.0), ("Y", 3.0), ("Y", 4.0)], "cluster_name string, f double")
    got = {r.cluster_name: r.z_score for r in segments.segment_profiles(seg, ["f"]).collect()}
    assert got == {"X": -0.7746, "Y": 0.7746}
