"""How far each customer feature moved between two periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from cardlens.plans.workspace import write_and_reload

PERIODS = ("earlier", "later")


def feature_drift(earlier: DataFrame, later: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: customers with a value and their mean in each period, and the Kolmogorov-Smirnov distance.

    The distance is the largest difference between the shares of customers at or below any value; it is NULL if a
    period has no values.  Customers are first counted per value.  The values are then dealt into sorted
    ranges, and each range adds what lies below it, so no feature is ever ordered in one task.
    """
    def values(table: DataFrame, period: str) -> DataFrame:
        doubles = table.select(*(F.col(name).cast("double").alias(name) for name in features))
        return doubles.unpivot([], list(features), "feature", "value").where("value is not null").select(
            "feature", "value", *(F.lit(int(period == name)).alias(name) for name in PERIODS))

    counts = values(earlier, "earlier").union(values(later, "later")).groupBy("feature", "value").agg(
        *(F.sum(name).alias(name) for name in PERIODS))
    ranged = write_and_reload(
        counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "feature-values")

    parts = ranged.groupBy("feature", "part").agg(
        *(F.sum(name).alias(name) for name in PERIODS), *(F.sum(F.col("value") * F.col(name)).alias(f"{name}_sum") for name in PERIODS))
    below = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    starts = parts.select(
        "feature", "part", *(F.coalesce(F.sum(name).over(below), F.lit(0)).alias(f"{name}_below") for name in PERIODS),
        *(F.sum(name).over(whole).alias(f"{name}_all") for name in PERIODS))
    running = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranged.select("feature", "part", *(F.sum(name).over(running).alias(name) for name in PERIODS)).join(starts, ["feature", "part"])
    one, other = ((F.col(name) + F.col(f"{name}_below")) / F.nullif(F.col(f"{name}_all"), F.lit(0)) for name in PERIODS)
    distances = reached.groupBy("feature").agg(F.max(F.abs(one - other)).alias("ks_distance"))

    sums = parts.groupBy("feature").agg(*(F.sum(name).alias(name) for name in (*PERIODS, "earlier_sum", "later_sum")))
    names = earlier.sparkSession.createDataFrame([(name,) for name in features], "feature string")
    return names.join(sums, "feature", "left").join(distances, "feature", "left").select(
        "feature", *(F.coalesce(name, F.lit(0)).alias(f"{name}_customers") for name in PERIODS),
        *((F.col(f"{name}_sum") / F.nullif(F.col(name), F.lit(0))).alias(f"{name}_mean") for name in PERIODS), "ks_distance")
