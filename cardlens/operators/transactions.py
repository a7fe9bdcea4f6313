"""Transaction profiling over all silver transactions (no window, no segment filter)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import (
    day_name, day_number, exact_sum, hour_of, is_weekend, month_name, round_half_away,
)
from cardlens.operators.codes import with_category
from cardlens.operators.distributions import exact_quantiles
from cardlens.operators.reports import spend_mean, spend_total


def _edges_label(value: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """Band label ('0-10', ..., '1000+') and its lower edge for a value."""
    def fmt(x: float) -> str:
        return str(int(x)) if float(x).is_integer() else str(x)

    bounds = [0, *edges]
    label = F.lit(f"{fmt(edges[-1])}+")
    lower = F.lit(float(edges[-1]))
    for lo, hi in reversed(list(zip(bounds[:-1], bounds[1:]))):
        label = F.when(value < F.lit(hi), F.lit(f"{fmt(lo)}-{fmt(hi)}")).otherwise(label)
        lower = F.when(value < F.lit(hi), F.lit(float(lo))).otherwise(lower)
    return label, lower


def transaction_overview(silver: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL customer ids, earliest and latest date."""
    return silver.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min("txn_date").alias("earliest_date"),
        F.max("txn_date").alias("latest_date"),
    )


def amount_summary(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Minimum, maximum, mean and exact median amount, each to 2 decimals.

    The median comes from the bracketed distributed quantiles, so the
    amounts are never gathered in one task.
    """
    stats = silver.agg(
        round_half_away(F.min("amount"), 2).alias("min_amount"),
        round_half_away(F.max("amount"), 2).alias("max_amount"),
        spend_mean(settings).alias("avg_amount"),
    )
    median = exact_quantiles(silver.select(F.lit("amount").alias("series"), F.col("amount").alias("value")), [0.5])
    one = F.lit(1)
    # Both sides are single rows; the left join keeps the statistics when no amount exists.
    return stats.withColumn("_k", one).join(median.withColumn("_k", one), "_k", "left").select(
        "min_amount", "max_amount", "avg_amount", round_half_away("value", 2).alias("median_amount")
    )


def amount_buckets(silver: DataFrame, edges: Sequence[float] = DEFAULT_SETTINGS.amount_edges) -> DataFrame:
    """Transactions per amount band (lower edge included), by band minimum."""
    label, lower = _edges_label(F.col("amount"), edges)
    return (
        silver.groupBy(label.alias("bucket"), lower.alias("_lo"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("_lo")
        .drop("_lo")
    )


def weekday_counts(silver: DataFrame) -> DataFrame:
    """Rows per weekday name and number (Sunday = 0); NULL dates form one row."""
    return (
        silver.groupBy(day_name("txn_date").alias("day_name"), day_number("txn_date").alias("day_num"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("day_num").asc_nulls_last())
    )


def hourly_volume(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count, spend and mean per hour for rows with a known time."""
    return (
        silver.where(F.col("time_hhmmss").isNotNull())
        .groupBy(hour_of("time_hhmmss").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            spend_total(settings).alias("total_amount"),
            spend_mean(settings).alias("avg_amount"),
        )
        .orderBy("hour")
    )


def transaction_mix(silver: DataFrame) -> DataFrame:
    """Counts by (type, description), (code, description) and recurring flag."""
    stacked = silver.select(
        F.explode(F.array(
            F.struct(F.lit("type").alias("dimension"), F.col("txn_type").alias("value"),
                     F.col("txn_type_desc").alias("description")),
            F.struct(F.lit("code").alias("dimension"), F.col("txn_code").alias("value"),
                     F.col("txn_code_desc").alias("description")),
            F.struct(F.lit("recurring").alias("dimension"), F.col("recurring").alias("value"),
                     F.lit(None).cast("string").alias("description")),
        )).alias("p")
    ).select("p.*")
    return stacked.groupBy("dimension", "value", "description").agg(F.count(F.lit(1)).alias("count")).orderBy(
        "dimension", F.col("count").desc(), F.col("value").asc_nulls_last(), F.col("description").asc_nulls_last()
    )


def customer_activity(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS,
                      rounded: bool = True) -> DataFrame:
    """Per customer id (NULL one group): rows, exact spend and mean amount.

    The mean is rounded to 2 decimals for the report and left unrounded when
    it feeds cohort comparisons.
    """
    total = exact_sum("amount", settings.money_scale)
    mean = F.try_divide(total, F.count(F.lit(1)).cast("double"))
    return silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        total.alias("total_spend"),
        (round_half_away(mean, 2) if rounded else mean).alias("avg_amount"),
    )


def activity_buckets(silver: DataFrame, edges: Sequence[int] = DEFAULT_SETTINGS.activity_edges) -> DataFrame:
    """Customers per transaction-count band, by band minimum."""
    per_customer = silver.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    label, lower = _edges_label(F.col("n"), edges)
    return (
        per_customer.groupBy(label.alias("bucket"), lower.alias("_lo"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("_lo")
        .drop("_lo")
    )


def daily_timeline(silver: DataFrame, start: dt.date | None = None,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and spend per date, optionally from ``start``; gaps are not filled."""
    rows = silver if start is None else silver.where(F.col("txn_date") >= F.lit(start))
    return (
        rows.groupBy("txn_date")
        .agg(F.count(F.lit(1)).alias("count"), spend_total(settings).alias("total_amount"))
        .orderBy(F.col("txn_date").asc_nulls_last())
    )


def top_codes(silver: DataFrame, n: int = 15, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The n most frequent non-NULL codes with their mean amount; ties by code."""
    return (
        silver.where(F.col("mcc").isNotNull())
        .groupBy("mcc")
        .agg(F.count(F.lit(1)).alias("count"), spend_mean(settings).alias("avg_amount"))
        .orderBy(F.col("count").desc(), "mcc")
        .limit(n)
    )


def category_volume(silver: DataFrame, mart: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and mean amount per category; unmatched codes form a NULL category."""
    tagged = with_category(silver, mart, None, settings)
    return (
        tagged.groupBy("category")
        .agg(F.count(F.lit(1)).alias("txn_count"), spend_mean(settings).alias("avg_amount"))
        .orderBy(F.col("txn_count").desc(), F.col("category").asc_nulls_last())
    )


def weekend_split(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count and mean amount for weekend against weekday rows (NULL date is weekday)."""
    kind = F.when(is_weekend("txn_date"), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    return (
        silver.groupBy(kind.alias("day_type"))
        .agg(F.count(F.lit(1)).alias("count"), spend_mean(settings).alias("avg_amount"))
        .orderBy("day_type")
    )


def monthly_volume(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and spend per calendar month, ignoring the year; NULL dates one row."""
    return (
        silver.groupBy(month_name("txn_date").alias("month"), F.month("txn_date").alias("month_num"))
        .agg(F.count(F.lit(1)).alias("count"), spend_total(settings).alias("total_amount"))
        .orderBy(F.col("month_num").asc_nulls_last())
    )
