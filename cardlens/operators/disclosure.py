"""How few customers share a known purchase: the risk that an anonymised copy gives someone away."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.operators.merchants import canonical_name

LEVELS = ("k_place", "k_merchant", "k_date")


def reidentification_risk(silver: DataFrame) -> DataFrame:
    """Per customer with a located row, the smallest group that one known purchase leaves.

    The purchase is known by its place, then also by its merchant, then also by its date; a group's size is its
    number of distinct customers, and 1 singles the customer out.  Rows that lack a part count in no group that
    needs it.  Only distinct combinations are shuffled, so frequent buyers and repeated rows add nothing.
    """
    place = F.upper(F.trim("city_state"))
    rows = silver.where((F.col("customer_id") != "") & (F.length(place) > 2)).select(
        "customer_id", place.alias("place"), "merchant", "txn_date").distinct()
    known = rows.withColumn("merchant", F.nullif(canonical_name("merchant"), F.lit("")))

    def smallest(level: str, *parts: str) -> DataFrame:
        members = known.dropna(subset=list(parts)).select("customer_id", *parts).distinct()
        sizes = members.groupBy(*parts).agg(F.count(F.lit(1)).alias("size"))
        return members.join(sizes, list(parts)).groupBy("customer_id").agg(F.min("size").alias(level))

    risk = smallest("k_place", "place").join(smallest("k_merchant", "place", "merchant"), "customer_id", "left").join(
        smallest("k_date", "place", "merchant", "txn_date"), "customer_id", "left")
    # least() passes over a NULL, which stands for a customer without such a group
    return risk.select("customer_id", "k_place", F.least("k_place", "k_merchant").alias("k_merchant"), F.least(*LEVELS).alias("k_date"))


def singled_out(risk: DataFrame) -> DataFrame:
    """The share of customers whom one known purchase singles out, per level of knowledge."""
    return risk.agg(*(F.avg((F.col(level) == 1).cast("int")).alias(level) for level in LEVELS))
