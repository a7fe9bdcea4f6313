"""Repeatable sample of transacting individuals with all their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.operators.transactions import customer_activity


def sample_customers(customers: DataFrame, silver: DataFrame, n: int = 500, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Exactly min(n, eligible) individuals who have transactions, and their transactions.

    Eligible ids are ranked by a seeded hash and the first n kept, so the same
    seed and data always give the same sample whatever the partitioning.  The
    ranking is a top-n (bounded) sort, not a global shuffle sort.
    """
    activity = customer_activity(silver).select("customer_id", "txn_count")
    eligible = customers.where(F.col("individual") == "Y").select("customer_id").join(
        activity, "customer_id", "inner"
    )
    ranked = eligible.withColumn("_key", F.xxhash64(F.lit(seed), F.col("customer_id")))
    chosen = ranked.orderBy("_key", "customer_id").limit(n).select("customer_id", F.col("txn_count").cast("long"))
    # chosen holds at most n ids, so it is broadcast to the fact scan.
    rows = silver.join(F.broadcast(chosen.select("customer_id")), "customer_id", "left_semi")
    return chosen, rows
