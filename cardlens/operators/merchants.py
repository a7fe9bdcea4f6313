"""Canonical merchant names, and the merchants that trade only in the home state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import exact_sum, from_minor_units, minor_units, safe_ratio
from cardlens.plans.broadcast import with_one_row

SUMS = ("rows", "spend", "home", "located")


def canonical_name(merchant: Column | str) -> Column:
    """One spelling for all variants of a merchant text.

    Upper case, commas read as blanks, words divided by any Unicode white space and joined by
    single spaces, store numbers ('#' and digits) left out unless nothing else is there.  Blank text
    gives an empty name.  A canonical name maps to itself.
    """
    merchant = F.col(merchant) if isinstance(merchant, str) else merchant
    spaced = F.translate(F.upper(merchant), ",", " ")
    words = F.filter(F.split(spaced, r"\p{IsWhite_Space}+"), lambda word: word != "")
    named = F.filter(words, lambda word: ~word.rlike(r"^#[0-9]+\z"))
    return F.array_join(F.when(F.size(named) > 0, named).otherwise(words), " ")


def merchant_names(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every distinct merchant text with its canonical name, silver rows and exact spend.

    Names are worked out after the aggregation, once per distinct text.
    """
    texts = silver.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_sum("amount", settings.money_scale).alias("total_spend"))
    return texts.select("merchant", canonical_name("merchant").alias("canonical_name"), "txn_count", "total_spend")


def merchant_totals(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, exact spend and distinct customers per canonical name.

    Rows are first combined per text and customer, so a large merchant's customers are counted
    from a table without repeats.
    """
    amount = minor_units("amount", settings.money_scale)
    pairs = silver.where(F.col("merchant").isNotNull()).groupBy("merchant", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("spend"))
    pairs = pairs.groupBy(canonical_name("merchant").alias("canonical_name"), "customer_id").agg(
        F.sum("rows").alias("rows"), F.sum("spend").alias("spend"))
    return pairs.groupBy("canonical_name").agg(
        F.sum("rows").alias("transaction_count"),
        from_minor_units(F.sum("spend"), settings.money_scale).alias("total_spend"),
        F.count("customer_id").alias("unique_customers"),
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in SUMS]


def local_merchants(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merchants whose located transactions are all in the home state, with the segment each suits best.

    ``scoped`` holds the report population.  A merchant goes by its canonical name; rows without one count for no merchant.
    A location of over two characters ends in its state.  A segment's lift is its share of the
    merchant's spend over its share of all spend; the best segment has the highest, ties by name.
    """
    place = F.upper(F.trim("city_state"))
    state = F.when(F.length(place) > 2, F.right(place, F.lit(2)))
    amount = minor_units("amount", settings.money_scale)
    # Per (text, customer): small enough to count customers and segments without further passes over the facts.
    pairs = scoped.groupBy("merchant", "customer_id", "cluster_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("spend"),
        F.count_if(state == settings.home_state).alias("home"), F.count(state).alias("located"),
    )
    named = pairs.select(canonical_name("merchant").alias("merchant"), "customer_id", "cluster_name", *SUMS)
    customers = named.where(F.col("merchant") != "").groupBy("merchant", "customer_id", "cluster_name").agg(*_sums())
    segments = customers.groupBy("merchant", "cluster_name").agg(F.count("customer_id").alias("customers"), *_sums())
    # The scope's spend per segment is one row with one entry per segment.
    overall = pairs.groupBy("cluster_name").agg(F.sum("spend").alias("spend")).agg(
        F.map_from_entries(F.collect_list(F.struct("cluster_name", "spend"))).alias("scope"), F.sum("spend").alias("scope_spend"))
    merchants = segments.groupBy("merchant").agg(
        F.sum("customers").alias("unique_customers"), *_sums(),
        F.collect_list(F.struct("cluster_name", "spend")).alias("segments"))
    merchants = with_one_row(merchants.where((F.col("located") > 0) & (F.col("home") == F.col("located"))), overall)

    def lift(segment: Column) -> Column:
        return safe_ratio(segment["spend"], F.col("spend")) / safe_ratio(F.try_element_at("scope", segment["cluster_name"]), F.col("scope_spend"))

    best = F.array_min(F.transform("segments", lambda s: F.struct((-lift(s)).alias("lift"), s["cluster_name"].alias("name"))))
    return merchants.withColumn("best", best).select(
        "merchant", F.col("rows").alias("transaction_count"), from_minor_units("spend", settings.money_scale).alias("total_spend"),
        "unique_customers", F.col("best.name").alias("best_segment"), (-F.col("best.lift")).alias("lift"))
