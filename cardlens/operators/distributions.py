"""Distribution summaries: equal-width histograms, kernel densities, box summaries.

Inputs are long tables of (series, value).  Per-series parameters (range,
count, deviation, quartiles) come from one small aggregation and are joined
back by series name, a table with one row per series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def histogram(values: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from each series' minimum to its maximum.

    A value v falls in bin floor((v - min) / width) + 1, the maximum in the last
    bin; a constant series puts every value in bin 1 of width 0.  Every bin
    1..bins is listed, empty ones with count 0.
    """
    v = values.where(F.col("value").isNotNull()).select("series", F.col("value").cast("double").alias("value"))
    stats = v.groupBy("series").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    binned = v.join(F.broadcast(stats), "series").select(
        "series",
        F.when(F.col("width") == 0, F.lit(1)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.lit(bins))
        ).alias("bin"),
    )
    counts = binned.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("series", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, ["series", "bin"], "left")
        .select(
            "series", F.col("bin").cast("int"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("series", "bin")
    )


def density_curve(values: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per series on an even grid from min to max.

    Bandwidth h = sd * n^(-1/5) (Scott's rule); series with fewer than two
    values or no spread are skipped.  Values are first reduced to distinct
    values with weights, then each is evaluated against the fixed-size grid
    of its series and summed with map-side partial aggregation.
    """
    v = values.where(F.col("value").isNotNull()).select("series", F.col("value").cast("double").alias("value"))
    stats = v.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    )
    grid = stats.select(
        "series", "n", "h",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
        "lo", "hi",
    ).withColumn(
        "x", F.col("lo") + (F.col("point") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    ).select("series", "point", "x", "n", "h")
    weighted = v.groupBy("series", "value").agg(F.count(F.lit(1)).alias("w"))
    z = (F.col("x") - F.col("value")) / F.col("h")
    kernel = F.col("w") * F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2 * math.pi))
    summed = weighted.join(F.broadcast(grid), "series").groupBy("series", "point", "x", "n", "h").agg(
        F.sum(kernel).alias("_k")
    )
    return summed.select(
        "series", F.col("point").cast("int"), "x",
        (F.col("_k") / (F.col("n").cast("double") * F.col("h"))).alias("density"),
    ).orderBy("series", "point")


def exact_quantiles(values: DataFrame, probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles per series by linear interpolation (position (n - 1) * p).

    Never gathers a whole series: an approximate sketch brackets each target
    rank (its rank error is at most n / accuracy, so brackets two steps wide
    always contain the target), the rows below each bracket are counted, and
    only the distinct values inside the brackets, with their counts, are
    ranked to find the two order statistics to interpolate.
    """
    probs = [float(p) for p in probabilities]
    step = 2.0 / accuracy
    lows = [max(0.0, p - step) for p in probs]
    highs = [min(1.0, p + step) for p in probs]
    v = values.where(F.col("value").isNotNull()).select("series", F.col("value").cast("double").alias("value"))
    sketch = v.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", lows, accuracy).alias("_lo"),
        F.percentile_approx("value", highs, accuracy).alias("_hi"),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
    )
    targets = sketch.select(
        "series", "n",
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_lo").alias("lo"),
                                  F.col("_hi").alias("hi"))).alias("k", "t"),
        "_min", "_max",
    ).select(
        "series", "n", "k", F.col("t.p").alias("p"),
        F.when(F.col("t.p") - F.lit(step) <= 0, F.col("_min")).otherwise(F.col("t.lo")).alias("lo"),
        F.when(F.col("t.p") + F.lit(step) >= 1, F.col("_max")).otherwise(F.col("t.hi")).alias("hi"),
    )
    # One row per series and probability: bounded by the number of series.
    placed = v.join(F.broadcast(targets), "series")
    # Rows below each bracket, and the nearest values just outside it (a
    # target rank can sit one step beyond a bracket on very small series).
    below = placed.groupBy("series", "k").agg(
        F.count_if(F.col("value") < F.col("lo")).alias("below"),
        F.max(F.when(F.col("value") < F.col("lo"), F.col("value"))).alias("below_max"),
        F.min(F.when(F.col("value") > F.col("hi"), F.col("value"))).alias("above_min"),
    )
    inside = placed.where((F.col("value") >= F.col("lo")) & (F.col("value") <= F.col("hi"))).groupBy(
        "series", "k", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = inside.join(below, ["series", "k"]).join(targets.select("series", "k", "n", "p"), ["series", "k"])
    upto = Window.partitionBy("series", "k").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_last", F.col("below") + F.sum("c").over(upto) - 1)  # 0-based rank of last copy
    pos = (F.col("n") - 1).cast("double") * F.col("p")
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)

    def at(rank):
        found = F.min_by("value", F.when(F.col("_last") >= rank, F.col("_last")))
        return F.when(F.first(rank < F.col("below")), F.first("below_max")).otherwise(
            F.coalesce(found, F.first("above_min"))
        )

    picked = ranked.groupBy("series", "k", "p", "n").agg(at(lo_rank).alias("v_lo"), at(hi_rank).alias("v_hi"))
    frac = pos - F.floor(pos)
    return picked.select(
        "series", "p", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac).alias("value")
    )


def box_summary(values: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per series."""
    v = values.where(F.col("value").isNotNull()).select("series", F.col("value").cast("double").alias("value"))
    quartiles = exact_quantiles(v, [0.25, 0.5, 0.75])
    q = quartiles.groupBy("series").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    # q has one row per series.
    whiskers = v.join(F.broadcast(q), "series").groupBy("series", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("whisker_high"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).alias("outliers"),
    )
    return whiskers.orderBy("series")


def stack_series(*parts: tuple[str, DataFrame, str]) -> DataFrame:
    """Long (series, value) table from (name, frame, column) parts."""
    frames = [df.select(F.lit(name).alias("series"), F.col(col).cast("double").alias("value")) for name, df, col in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
