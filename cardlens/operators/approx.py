"""Approximate aggregates with stated error bounds, for very large inputs.

Sketches merge map-side, so each aggregate ships one small sketch per
partition and group instead of the values themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles; each value's rank is within n / accuracy of p * n.

    The default accuracy of 10,000 bounds the rank error at 0.0001 n.
    """
    probs = [float(p) for p in probabilities]
    one = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("q"))
    return one.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))).alias("r")
    ).select(F.col("r.p").alias("p"), F.col("r.value").alias("value")).orderBy("p")


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, log2_size: int = 14) -> DataFrame:
    """Exact row count and approximate distinct ``col`` per key, in one scan.

    A HyperLogLog sketch of 2**log2_size registers errs by about 0.8%.  Until a
    group has some hundred distinct values its sketch lists them, so small
    groups are exact and take little memory.
    """
    counted = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.hll_sketch_agg(col, F.lit(log2_size)).alias("_sketch"),
    )
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long")
    return counted.select(*keys, "transaction_count", estimate.alias("approx_customers"))
