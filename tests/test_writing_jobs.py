"""Jobs that write tables: sample, layer rebuild, extracts; report reconciliation."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from cardlens.operators.quality import QualityCheckError
from cardlens.plans import extracts, jobs, rebuild
from cardlens.plans.layers import Layers
from cardlens.plans.sampling import sample_customers
from cardlens.plans.workspace import checkpoint_root, new_folder
from cardlens.sources.csv_files import read_csv_strings
from cardlens.sources.tables import MissingInputError


def test_sample_is_exact_repeatable_and_counts_rows(spark, sf001):
    layers = Layers(spark, sf001)
    chosen, rows = sample_customers(layers.silver_customers, layers.silver_transactions, 300, 42)
    again, _ = sample_customers(layers.silver_customers, layers.silver_transactions, 300, 42)
    ids = {r.customer_id: r.txn_count for r in chosen.collect()}
    assert len(ids) == 300 and ids == {r.customer_id: r.txn_count for r in again.collect()}
    eligible = layers.silver_customers.where(F.col("individual") == "Y").join(
        layers.silver_transactions.select("customer_id").distinct(), "customer_id", "left_semi")
    assert set(ids) <= {r.customer_id for r in eligible.collect()}
    counted = {r.customer_id: r["count"] for r in rows.groupBy("customer_id").count().collect()}
    assert counted == ids
    everyone, _ = sample_customers(layers.silver_customers, layers.silver_transactions, 10**6, 42)
    assert everyone.count() == eligible.count()


def test_rebuild_stops_before_gold_when_checks_fail(spark, sf0001):
    folder = new_folder(spark, "short-dictionary")
    tables = Layers(spark, sf0001).tables
    for name in rebuild.REQUIRED_INPUTS:
        table = tables.read(name)
        (table.limit(400) if name == "mcc_codes" else table).write.parquet(f"{folder}/{name}.parquet")
    out = new_folder(spark, "rebuild-test")
    with pytest.raises(rebuild.RebuildFailed, match="mcc_mapping.code_count") as failure:
        rebuild.rebuild_layers(spark, folder, out)
    assert {layer for layer, _, _ in failure.value.written} == {"bronze", "silver"}
    (version,) = os.listdir(out)
    assert sorted(os.listdir(os.path.join(out, version))) == ["bronze", "silver"]


def test_rebuild_needs_every_input(spark, sf0001):
    folder, out = new_folder(spark, "missing-input"), new_folder(spark, "rebuild-missing")
    tables = Layers(spark, sf0001).tables
    for name in rebuild.REQUIRED_INPUTS[:-1]:
        tables.read(name).limit(5).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(MissingInputError, match="segment_members"):
        rebuild.rebuild_layers(spark, folder, out)
    assert not os.path.exists(out)


def test_rebuild_publishes_all_layers_and_a_rerun_replaces_them(spark, sf0001):
    first = {(r.layer, r.table_name): r.row_count for r in jobs.rebuild_layers(spark, sf0001).collect()}
    out = jobs.layers_folder(spark, sf0001)
    old_files = set(rebuild.published_table(spark, out, "silver", "transactions").inputFiles())
    again = {(r.layer, r.table_name): r.row_count for r in jobs.rebuild_layers(spark, sf0001).collect()}
    table = rebuild.published_table(spark, out, "silver", "transactions")
    assert again == first and len(first) == 9 and not old_files & set(table.inputFiles())
    silver = Layers(spark, sf0001).silver_transactions
    held = rebuild.published_table(spark, out, "silver", "quarantined_transactions")
    assert held.where("customer_id is not null and txn_date is not null").count() == 0 < held.count()
    assert table.select(*silver.columns).unionAll(held).exceptAll(silver).count() == 0
    assert table.count() + held.count() == silver.count()
    gold = rebuild.published_table(spark, out, "gold", "customer_features")
    assert gold.exceptAll(jobs.build_customer_features(spark, sf0001)).count() == 0
    assert first[("gold", "customer_features")] == gold.count() > 0


def test_validation_writes_its_report_and_then_fails(spark, sf0001):
    folder = new_folder(spark, "short-dictionary")
    for name in ("card_transactions", "customer_records", "mcc_codes"):
        table = Layers(spark, sf0001).tables.read(name)
        (table.orderBy("mcc").offset(1) if name == "mcc_codes" else table).write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(QualityCheckError, match=r"failed: mcc_mapping.code_count \(1 rows\)$"):
        jobs.validate_silver(spark, folder)
    reports = glob.glob(f"{checkpoint_root(spark)}/cardlens/silver-checks-*")
    assert spark.read.parquet(max(reports, key=os.path.getmtime)).count() == 12


def test_quarantined_transactions_do_not_fail_the_validation(spark, sf0001):
    report = {(r.table_name, r.check_name): r for r in jobs.validate_silver(spark, sf0001).collect()}
    silver = Layers(spark, sf0001).silver_transactions
    assert len(report) == 12 and all(r.passed and r.failing == 0 for r in report.values())
    assert report["transactions", "customer_not_null"].quarantined == silver.where("customer_id is null").count()
    assert report["transactions", "date_not_null"].quarantined == silver.where("txn_date is null").count() > 0


def test_extracts_round_trip(spark, sf001):
    layers = Layers(spark, sf001)
    out = new_folder(spark, "extracts-test")
    written = {r.extract: r for r in extracts.publish_report_extracts(spark, layers, out).collect()}
    assert len(written) == 16
    frame, _ = extracts.report_extracts(layers)["top_merchants"]
    back = read_csv_strings(spark, written["top_merchants"].path, frame.columns)
    want = {(r.merchant, str(r.transaction_count)) for r in frame.collect()}
    assert {(r.merchant, r.transaction_count) for r in back.collect()} == want


def test_reports_reconcile_with_scope(spark, sf001):
    rows = jobs.reconcile_report_totals(spark, sf001).collect()
    assert len(rows) == 5 and all(r.matches for r in rows)
