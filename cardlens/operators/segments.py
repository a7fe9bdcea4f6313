"""Segment reports: profiles, category mix, geography, recurring spend, top lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS, HEADLINE_CATEGORIES, Settings
from cardlens.functions.columns import city_of, round_half_away, state_of
from cardlens.operators.features import FEATURE_COLUMNS
from cardlens.operators.reports import share_of_total, spend_mean, spend_total


def segmented_features(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Every feature column of segmented customers plus cluster and cluster_name."""
    return features.join(segments.select("customer_id", "cluster", "cluster_name"), "customer_id", "inner")


def segment_profiles(segmented: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Per segment and feature: segment mean, population mean and z-score.

    z = (segment mean - population mean) / sample standard deviation over all
    segmented customers, NULL when that deviation is 0 or undefined.  All
    features are aggregated side by side, per segment and over all of them, and
    only the few aggregated rows are turned into one row per feature.
    """
    wide = segmented.rollup("cluster_name").agg(
        F.grouping_id().alias("_level"),
        *[F.struct(F.avg(F.col(c).cast("double")).alias("mean"), F.stddev_samp(F.col(c).cast("double")).alias("sd")).alias(c) for c in cols],
    )
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), f"{c}.mean", f"{c}.sd") for c in cols]))
    rolled = wide.select("_level", "cluster_name", named.alias("p")).select("_level", "cluster_name", "p.*")
    population = rolled.where(F.col("_level") == 1).select(
        "feature", F.col("mean").alias("population_mean"), "sd"
    )
    per_segment = rolled.where(F.col("_level") == 0).select(
        "cluster_name", "feature", F.col("mean").alias("cluster_mean")
    )
    # population holds one row per feature.
    joined = per_segment.join(F.broadcast(population), "feature", "inner")
    z = F.when(F.col("sd") > 0, (F.col("cluster_mean") - F.col("population_mean")) / F.col("sd"))
    return joined.select(
        "cluster_name",
        "feature",
        round_half_away("cluster_mean", 4).alias("cluster_mean"),
        round_half_away("population_mean", 4).alias("population_mean"),
        round_half_away(z, 4).alias("z_score"),
    ).orderBy("cluster_name", "feature")


def top_distinctive_features(profile: DataFrame, n: int = 15) -> DataFrame:
    """The n features with the largest absolute z per segment (NULL z last)."""
    w = Window.partitionBy("cluster_name").orderBy(
        F.abs("z_score").desc_nulls_last(), F.col("feature")
    )
    return (
        profile.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cluster_name", F.col("rank").cast("int"), "feature", "z_score")
        .orderBy("cluster_name", "rank")
    )


def segment_categories(segmented: DataFrame, categories: Sequence[str] = HEADLINE_CATEGORIES) -> DataFrame:
    """Unweighted mean category share per segment, as a percent to 1 decimal."""
    return segmented.groupBy("cluster_name").agg(
        *[round_half_away(F.avg(f"{c}_share") * F.lit(100.0), 1).alias(c) for c in categories]
    ).orderBy("cluster_name")


def segment_geo(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transactions, spend and customers per segment, home state against elsewhere.

    NULL locations and those shorter than two characters are left out, so
    'NA' counts as away.
    """
    loc = F.col("city_state")
    label = F.when(state_of(loc) == F.lit(settings.home_state), F.lit(settings.home_label)).otherwise(
        F.lit(settings.away_label)
    )
    return (
        scoped.where(loc.isNotNull() & (F.length(loc) >= 2))
        .groupBy("cluster_name", label.alias("location"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            spend_total(settings).alias("total_spend"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy("cluster_name", "location")
    )


def segment_recurring(scoped: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Count, spend and mean per segment, recurring ('Y') against everything else."""
    kind = F.when(F.col("recurring") == "Y", F.lit("Recurring")).otherwise(F.lit("Non-Recurring"))
    return (
        scoped.groupBy("cluster_name", kind.alias("txn_type"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            spend_total(settings).alias("total_spend"),
            spend_mean(settings).alias("avg_amount"),
        )
        .orderBy("cluster_name", "txn_type")
    )


def top_per_segment(rows: DataFrame, group_col: str, n: int = 10,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per segment, the n groups with the largest rounded spend; ties by group text.

    The row_number filter is planned as a per-partition group limit, so only
    the top rows of each segment leave the map side.
    """
    agg = rows.groupBy("cluster_name", group_col).agg(
        F.count(F.lit(1)).alias("txn_count"),
        spend_total(settings).alias("total_spend"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    w = Window.partitionBy("cluster_name").orderBy(
        F.col("total_spend").desc(), F.col(group_col).asc_nulls_last()
    )
    return (
        agg.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .orderBy("cluster_name", "_rank")
        .drop("_rank")
    )


def _home(scoped: DataFrame, settings: Settings) -> DataFrame:
    return scoped.where(state_of("city_state") == F.lit(settings.home_state))


def _away(scoped: DataFrame, settings: Settings) -> DataFrame:
    loc = F.col("city_state")
    return scoped.where(loc.isNotNull() & (state_of(loc) != F.lit(settings.home_state)))


def segment_home_merchants(scoped: DataFrame, n: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Top home-state merchants per segment by spend."""
    return top_per_segment(_home(scoped, settings), "merchant", n, settings)


def segment_home_cities(scoped: DataFrame, n: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Top home-state cities per segment, city text as written."""
    rows = _home(scoped, settings).withColumn("city", city_of("city_state"))
    return top_per_segment(rows, "city", n, settings)


def segment_away_merchants(scoped: DataFrame, n: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Top merchants outside the home state per segment; NULL locations excluded."""
    return top_per_segment(_away(scoped, settings), "merchant", n, settings)


def segment_away_cities(scoped: DataFrame, n: int = 10, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Top cities outside the home state per segment; namesakes in other states merge."""
    rows = _away(scoped, settings).withColumn("city", city_of("city_state"))
    return top_per_segment(rows, "city", n, settings)


def segment_sizes(segmented: DataFrame) -> DataFrame:
    """Customers and percent of all segmented customers per segment."""
    counts = segmented.groupBy("cluster_name").agg(F.count(F.lit(1)).alias("customers"))
    return counts.select("cluster_name", "customers", share_of_total("customers", 1).alias("pct")).orderBy(
        "cluster_name"
    )


def segment_mix_shares(geo: DataFrame, recurring: DataFrame) -> DataFrame:
    """Each home/away and recurring row as a percent of its segment's transactions."""
    rows = geo.select(
        F.lit("geo").alias("report"), "cluster_name", F.col("location").alias("group_label"), "txn_count"
    ).unionByName(
        recurring.select(
            F.lit("recurring").alias("report"), "cluster_name", F.col("txn_type").alias("group_label"), "txn_count"
        )
    )
    return rows.select(
        "report", "cluster_name", "group_label", "txn_count",
        share_of_total("txn_count", None, ["report", "cluster_name"]).alias("pct"),
    ).orderBy("report", "cluster_name", "group_label")


def segment_scorecard(segmented: DataFrame, geo: DataFrame, recurring: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Size, share, mean spend and count, total spend, spend per transaction,
    home percent and recurring percent per segment (all unrounded)."""
    base = segmented.groupBy("cluster_name").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("total_spend").alias("avg_spend"),
        F.avg(F.col("transaction_count").cast("double")).alias("avg_txns"),
        F.sum("total_spend").alias("total_spend"),
    )

    def part(df: DataFrame, label_col: str, label: str, name: str) -> DataFrame:
        return df.groupBy("cluster_name").agg(
            F.try_divide(
                F.sum(F.when(F.col(label_col) == label, F.col("txn_count"))).cast("double") * F.lit(100.0),
                F.sum("txn_count").cast("double"),
            ).alias(name)
        )

    home = part(geo, "location", settings.home_label, "home_pct")
    rec = part(recurring, "txn_type", "Recurring", "recurring_pct")
    return (
        base.join(home, "cluster_name", "left")
        .join(rec, "cluster_name", "left")
        .select(
            "cluster_name", "customers", share_of_total("customers", None).alias("pct"),
            "avg_spend", "avg_txns", "total_spend",
            F.try_divide(F.col("avg_spend"), F.col("avg_txns")).alias("spend_per_txn"),
            "home_pct", "recurring_pct",
        )
        .orderBy("cluster_name")
    )


def revenue_at_risk(scorecard: DataFrame) -> DataFrame:
    """Segments ranked by total spend with each one's ratio to the largest."""
    ranked = Window.orderBy(F.col("total_spend").desc(), F.col("cluster_name"))
    everything = Window.partitionBy()
    return scorecard.select(
        "cluster_name", "total_spend",
        F.row_number().over(ranked).cast("int").alias("rank"),
        F.try_divide(F.col("total_spend"), F.max("total_spend").over(everything)).alias("ratio_to_max"),
    ).orderBy("rank")
