"""Data-quality checks, layer row counts, NULL profiles and report reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F, types as T

from cardlens.plans.broadcast import with_one_row
from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import exact_sum


class QualityCheckError(RuntimeError):
    """Raised when at least one data-quality check fails."""


def _type_check(df: DataFrame, col: str, expected: type) -> int:
    """0 when the column has the expected Spark type, else 1 (decided from the schema)."""
    return 0 if isinstance(df.schema[col].dataType, expected) else 1


def _transaction_checks(transactions: DataFrame) -> DataFrame:
    return transactions.agg(
        F.count_if(F.col("amount") <= 0).alias("amount_positive"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_not_null"),
        F.count_if(F.col("txn_date").isNull()).alias("date_not_null"),
        F.count_if(F.col("mcc").isNotNull() & (F.length("mcc") != 4)).alias("mcc_length"),
    ).select(
        F.lit("transactions").alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("amount_positive").alias("check_name"), F.col("amount_positive").alias("failing")),
            F.struct(F.lit("customer_not_null").alias("check_name"), F.col("customer_not_null").alias("failing")),
            F.struct(F.lit("date_not_null").alias("check_name"), F.col("date_not_null").alias("failing")),
            F.struct(F.lit("mcc_length").alias("check_name"), F.col("mcc_length").alias("failing")),
            F.struct(F.lit("amount_double").alias("check_name"),
                     F.lit(_type_check(transactions, "amount", T.DoubleType)).cast("long").alias("failing")),
            F.struct(F.lit("date_date").alias("check_name"),
                     F.lit(_type_check(transactions, "txn_date", T.DateType)).cast("long").alias("failing")),
        )).alias("c"),
    )


def validate_tables(transactions: DataFrame, customers: DataFrame, codes: DataFrame,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The twelve silver checks, one row each: table, check, failing rows, passed.

    Each table's checks are one aggregation (one scan per table); type checks
    come from the schema.  All twelve rows are produced before any decision.
    """
    tx = _transaction_checks(transactions)
    cu = customers.agg(
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("id_unique"),
    ).select(
        F.lit("customers").alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("id_unique").alias("check_name"), F.col("id_unique").cast("long").alias("failing")),
            F.struct(F.lit("wealth_boolean").alias("check_name"),
                     F.lit(_type_check(customers, "svc_wealth", T.BooleanType)).cast("long").alias("failing")),
            F.struct(F.lit("age_smallint").alias("check_name"),
                     F.lit(_type_check(customers, "age", T.ShortType)).cast("long").alias("failing")),
        )).alias("c"),
    )
    mc = codes.agg(
        F.abs(F.count(F.lit(1)) - F.lit(settings.expected_code_count)).alias("code_count"),
        F.count_if(F.length("mcc") != 4).alias("mcc_length"),
        F.count_if(F.col("label").isNull()).alias("label_not_null"),
    ).select(
        F.lit("mcc_mapping").alias("table_name"),
        F.explode(F.array(
            F.struct(F.lit("code_count").alias("check_name"), F.col("code_count").cast("long").alias("failing")),
            F.struct(F.lit("mcc_length").alias("check_name"), F.col("mcc_length").cast("long").alias("failing")),
            F.struct(F.lit("label_not_null").alias("check_name"), F.col("label_not_null").cast("long").alias("failing")),
        )).alias("c"),
    )
    out = tx.unionByName(cu).unionByName(mc).select(
        "table_name", "c.check_name", F.col("c.failing").cast("long").alias("failing")
    )
    return out.withColumn("passed", F.col("failing") == 0)


def with_quarantined(report: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The report with the quarantined transactions that offend against the same check; 0 for types and other tables."""
    held = _transaction_checks(quarantined).where(~F.col("c.check_name").isin("amount_double", "date_date")).select(
        "table_name", "c.check_name", F.col("c.failing").alias("quarantined"))
    # held is one row per check.
    return report.join(F.broadcast(held), ["table_name", "check_name"], "left").select(
        "table_name", "check_name", "failing", F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"), "passed")


def require_passed(report: DataFrame) -> list:
    """Collect the (twelve-row) report and raise when any check failed."""
    rows = report.collect()
    failed = [f"{r.table_name}.{r.check_name} ({r.failing} rows)" for r in rows if not r.passed]
    if failed:
        raise QualityCheckError("data-quality checks failed: " + ", ".join(failed))
    return rows


def layer_row_counts(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows per table in bronze and silver, and the rows removed by cleaning."""
    frames = []
    for name, (bronze, silver) in pairs.items():
        b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
        s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
        frames.append(with_one_row(b, s).select(F.lit(name).alias("table_name"), "bronze_rows", "silver_rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("removed", F.col("bronze_rows") - F.col("silver_rows"))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, listing only columns with at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns
    ])).alias("p")).select("p.*")
    return long.where(F.col("null_count") > 0)


def reconcile_report_totals(reports: Mapping[str, tuple[DataFrame, str, str]], scoped: DataFrame,
                            settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Check that each report's counts and spends add up to the scope's totals.

    ``reports`` maps a report name to (frame, count column, spend column).
    A report matches when its count equals the scope's and its spend differs
    by less than 0.005 per report row (each row's spend was rounded once).
    """
    scope = scoped.agg(
        F.count(F.lit(1)).alias("scope_count"),
        exact_sum("amount", settings.money_scale).alias("scope_spend"),
    )
    parts = []
    for name, (frame, count_col, spend_col) in reports.items():
        parts.append(frame.agg(
            F.lit(name).alias("report"),
            F.sum(count_col).cast("long").alias("report_count"),
            F.sum(F.col(spend_col).cast("decimal(28,2)")).cast("double").alias("report_spend"),
            F.count(F.lit(1)).alias("_rows"),
        ))
    summed = parts[0]
    for p in parts[1:]:
        summed = summed.unionByName(p)
    joined = with_one_row(summed, scope)
    matches = (F.col("report_count") == F.col("scope_count")) & (
        F.abs(F.col("report_spend") - F.col("scope_spend")) < F.lit(0.005) * F.col("_rows")
    )
    return joined.select("report", "report_count", "report_spend", "scope_count", "scope_spend",
                         matches.alias("matches")).orderBy("report")
