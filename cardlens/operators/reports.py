"""Spending reports over the report scope (segmented customers, report window).

Each report is one grouped aggregation over the scoped fact rows with
map-side partial aggregation; spend is summed exactly in minor units and
rounded half away from zero only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import (
    city_of, day_name, day_number, exact_sum, hour_of, month_name, round_half_away,
    state_of,
)
from cardlens.operators.codes import with_category


def spend_total(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Exact spend of the group, rounded to the money scale."""
    return round_half_away(exact_sum("amount", settings.money_scale), settings.money_scale)


def spend_mean(settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Exact spend over the row count, rounded to the money scale."""
    total = exact_sum("amount", settings.money_scale)
    return round_half_away(F.try_divide(total, F.count(F.lit(1)).cast("double")), settings.money_scale)


def category_spend(scoped: DataFrame, mart: DataFrame,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, spend, mean amount and customers per category, largest spend first.

    Codes without a rule are 'Other'; codes absent from the dictionary, and
    NULL codes, are 'Unknown'.
    """
    tagged = with_category(scoped, mart, settings.unknown_category, settings)
    return (
        tagged.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            spend_total(settings).alias("total_spend"),
            spend_mean(settings).alias("avg_amount"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("total_spend").desc(), F.col("category"))
    )


def daily_pattern(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, mean amount and spend per weekday (Sunday = 0)."""
    return (
        scoped.groupBy(day_number("txn_date").alias("day_num"), day_name("txn_date").alias("day_name"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            spend_mean(settings).alias("avg_amount"),
            spend_total(settings).alias("total_spend"),
        )
        .orderBy("day_num")
    )


def hourly_pattern(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, mean amount and spend per hour; unknown times form a NULL hour."""
    return (
        scoped.groupBy(hour_of("time_hhmmss").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            spend_mean(settings).alias("avg_amount"),
            spend_total(settings).alias("total_spend"),
        )
        .orderBy(F.col("hour").asc_nulls_last())
    )


def monthly_trend(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, active customers, mean amount and spend per calendar month."""
    return (
        scoped.groupBy(month_name("txn_date").alias("month"), F.month("txn_date").alias("month_num"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("customer_id").alias("active_customers"),
            spend_mean(settings).alias("avg_amount"),
            spend_total(settings).alias("total_spend"),
        )
        .orderBy(F.col("month_num").asc_nulls_last())
    )


def top_merchants(scoped: DataFrame, n: int = 20, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The n merchants (exact name text) with the most spend; ties by name."""
    return (
        scoped.groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            spend_total(settings).alias("total_spend"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("total_spend").desc(), F.col("merchant").asc_nulls_last())
        .limit(n)
    )


def top_locations(scoped: DataFrame, n: int = 30, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The n normalised (city, state) pairs with the most spend, marked home or away.

    Locations of two characters or fewer ('NA', empty) and NULL are left out;
    home is decided after the limit.
    """
    loc = F.col("city_state")
    rows = scoped.where(loc.isNotNull() & (F.length(loc) > 2)).select(
        F.upper(F.trim(city_of(loc))).alias("city"), state_of(loc).alias("state"), "amount", "customer_id"
    )
    top = (
        rows.groupBy("city", "state")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            spend_total(settings).alias("total_spend"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("total_spend").desc(), F.col("city"), F.col("state"))
        .limit(n)
    )
    return top.withColumn("home", F.col("state") == F.lit(settings.home_state)).orderBy(
        F.col("total_spend").desc(), F.col("city"), F.col("state")
    )


def headline_totals(monthly: DataFrame) -> DataFrame:
    """Total transactions, total (rounded) spend and spend per transaction."""
    total = F.sum(F.col("total_spend").cast("decimal(20,2)")).cast("double")
    agg = monthly.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("total_transactions"),
        total.alias("total_spend"),
    )
    return agg.select(
        "total_transactions", "total_spend",
        F.try_divide(F.col("total_spend"), F.col("total_transactions").cast("double")).alias("spend_per_transaction"),
    )


def segmented_demographics(features: DataFrame, segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Gender (silver customer) and age (feature row) of segmented customers with features."""
    return (
        features.select("customer_id", "age")
        .join(segments.select("customer_id"), "customer_id", "inner")
        .join(customers.select("customer_id", "gender"), "customer_id", "inner")
        .select("customer_id", "gender", "age")
    )


def share_of_total(count_col: str, digits: int | None, partition: list[str] | None = None) -> Column:
    """count * 100 / the total of count over ``partition`` (all rows when None).

    Used on already aggregated rows only, so the window holds few rows.
    """
    window = Window.partitionBy(*partition) if partition else Window.partitionBy()
    pct = F.col(count_col).cast("double") * F.lit(100.0) / F.sum(count_col).over(window).cast("double")
    return pct if digits is None else round_half_away(pct, digits)


def gender_mix(demographics: DataFrame) -> DataFrame:
    """Customers and percent by gender; NULL and empty merge into 'Not provided'."""
    label = F.when(F.col("gender").isNull() | (F.col("gender") == ""), F.lit("Not provided")).otherwise(F.col("gender"))
    counts = demographics.groupBy(label.alias("gender_label")).agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("gender_label", "customers", share_of_total("customers", 1).alias("pct")).orderBy(
        F.col("customers").desc(), "gender_label"
    )
