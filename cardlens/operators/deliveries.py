"""One row per real transaction, however often and by whichever file it was delivered.

Two silver rows are the same transaction when they agree in all 14 transaction columns; NULL agrees with
NULL but not with empty text.  The delivery history (how often, first and last arrival) is kept in
a form that merges, so a later delivery is added without reading earlier exports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import exact_sum, from_minor_units, minor_units
from cardlens.sources.schemas import TRANSACTION_FIELDS

HISTORY = ("deliveries", "first_received_at", "last_received_at")


def deduplicate(silver: DataFrame) -> DataFrame:
    """The distinct transactions among silver rows with their delivery history.

    One aggregation with map-side combination, so a row delivered very often never meets in one task.
    """
    return silver.groupBy(*TRANSACTION_FIELDS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def merge_deliveries(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """Two deduplicated tables as one: the same as deduplicating all their deliveries together."""
    return known.unionByName(arrived).groupBy(*TRANSACTION_FIELDS).agg(
        F.sum("deliveries").alias("deliveries"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
    )


def removed_repeats(transactions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row: silver rows, distinct transactions, and the rows and spend that counting repeats would add."""
    extra = F.col("deliveries") - 1
    return transactions.agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("silver_rows"),
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(extra), F.lit(0)).alias("rows_removed"),
        F.coalesce(from_minor_units(F.sum(extra * minor_units("amount", settings.money_scale)), settings.money_scale),
                   F.lit(0.0)).alias("spend_removed"),
    )


def shared_numbers(transactions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transaction numbers that different transactions carry, with how many and their spend."""
    return transactions.where(F.col("txn_number").isNotNull()).groupBy("txn_number").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("amount", settings.money_scale).alias("total_spend"),
    ).where(F.col("transactions") > 1)
