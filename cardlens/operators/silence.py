"""Customers who have been silent for longer than ever before, and who of them came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings


def disengaging_customers(silver: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per customer active in the feature window: last day, longest gap, present silence.

    ``disengaging`` is NULL for customers with a single active day, who have no gap to compare with.
    ``returned`` tells whether the customer bought anything after the window; later rows change nothing else.
    Rows shrink to one per customer and active day before they meet in a window.
    """
    start, end = settings.feature_start, settings.feature_end
    # All days after the window become one, so a customer's days are bounded by its length.
    day = F.least("txn_date", F.date_add(F.lit(end), 1)).alias("day")
    days = silver.where(F.col("txn_date") >= start).select("customer_id", day).distinct().join(
        customers.select("customer_id"), "customer_id", "left_semi")
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    within = F.col("day") <= end
    seen = days.select("customer_id", "day", gap.alias("gap")).groupBy("customer_id").agg(
        F.max(F.when(within, F.col("day"))).alias("last_active_date"),
        F.max(F.when(within, F.col("gap"))).alias("longest_gap_days"),
        F.bool_or(~within).alias("returned"),
    ).where("last_active_date is not null")
    silent = F.datediff(F.lit(end), "last_active_date")
    return seen.select(
        "customer_id", "last_active_date", "longest_gap_days", silent.alias("silent_days"),
        (silent > F.col("longest_gap_days")).alias("disengaging"), "returned",
    )


def return_rates(found: DataFrame) -> DataFrame:
    """Customers and the share who returned, by whether they were disengaging."""
    return found.groupBy("disengaging").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("returned").cast("int")).alias("returned_share")).orderBy("disengaging")
