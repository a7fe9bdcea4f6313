"""Plan shape and partitioning independence."""

import contextlib
import io
import re

from cardlens.plans import jobs
from cardlens.plans.layers import Layers


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_feature_table_scans_the_fact_table_twice_without_python(spark, sf001):
    plan = _plan(Layers(spark, sf001).customer_features)
    blocks = plan.split("\n\n")
    scans = [b for b in blocks if re.match(r"\(\d+\) Scan parquet", b) and "card_transactions" in b]
    assert 1 <= len(scans) <= 2, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = _plan(jobs.category_spend(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "amount" in s]
    assert fact, plan
    read = {c.split(":")[0] for c in fact[0].split(",")}
    assert read == {"mcc", "amount", "txn_date", "customer_id"}


def test_top_lists_use_per_partition_group_limits(spark, sf001):
    assert "WindowGroupLimit" in _plan(jobs.segment_home_merchants(spark, sf001))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    layers = Layers(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = (rows(layers.customer_features), rows(jobs.category_spend(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = (rows(Layers(spark, sf001).customer_features), rows(jobs.category_spend(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
