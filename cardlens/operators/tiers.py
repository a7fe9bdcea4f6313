"""Spending tiers per month, and a model of who moves to another tier next month.

A customer's tier is their quarter of the month's spending among all customers active in the month before
the move.  What is known at the end of one month describes the customer; the model learns how such
customers moved in the past and is applied to the newest month, so nothing later reaches a prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import minor_units, safe_ratio
from cardlens.operators.ranking import quarter_limits, with_rank

MOVES = ("DOWNGRADE", "STABLE", "UPGRADE")
PROBABILITIES = ("p_downgrade", "p_stable", "p_upgrade")
SHARE_WEIGHT = 0.01  # of each prediction comes from the plain class shares, so no class is ever ruled out


def _month(year_month: tuple[int, int]) -> tuple[dt.date, dt.date]:
    """First day of a month and of the one after."""
    year, month = year_month
    return dt.date(year, month, 1), dt.date(year + month // 12, month % 12 + 1, 1)


def _tier(value: str, limits: list) -> Column:
    return sum((F.when(F.col(value) > limit, 1).otherwise(0) for limit in limits), F.lit(1)).cast("int")


def active_customers(silver: DataFrame, customers: DataFrame, month: tuple[int, int],
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """What a month's rows say about each individual with any: spend, tier and model inputs, nothing from other months."""
    start, end = _month(month)
    amount = minor_units("amount", settings.money_scale)
    rows = silver.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(end)))
    daily = rows.groupBy("customer_id", "txn_date").agg(F.sum(amount).alias("spend"), F.count(F.lit(1)).alias("rows"), F.max(amount).alias("largest"))
    late = F.col("txn_date") >= F.lit(end - dt.timedelta(days=10))
    totals = daily.groupBy("customer_id").agg(
        F.sum("spend").alias("spend"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("days"), F.max("largest").alias("largest"),
        F.coalesce(F.sum(F.when(late, F.col("spend"))), F.lit(0)).alias("late"))
    known = totals.join(customers.where("individual = 'Y'").select("customer_id"), "customer_id", "left_semi")
    ranked = with_rank(known, [F.col("spend"), F.col("customer_id")])
    people = ranked.count()
    tier = _tier("spend", quarter_limits(ranked, "spend"))
    within = F.col("rank") * (4.0 / max(people, 1)) - F.col("tier") + 1
    inputs = [F.when(F.col("tier") == t, value).otherwise(0.0) for t in range(1, 5) for value in (F.lit(1.0), within, within * within)]
    inputs += [F.log1p(F.col("rows").cast("double")), F.log1p(F.col("days").cast("double")), F.log1p(F.col("spend").cast("double")),
               F.coalesce(safe_ratio(F.col("largest"), F.col("spend")), F.lit(0.0)), F.coalesce(safe_ratio(F.col("late"), F.col("spend")), F.lit(0.0))]
    return ranked.withColumn("tier", tier).select("customer_id", "spend", "tier", F.array(*[i.cast("double") for i in inputs]).alias("inputs"))


def with_next_tier(active: DataFrame, silver: DataFrame, month: tuple[int, int], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add next_tier, the tier among the same customers in another month (no rows there: no spend), and the move as text."""
    start, end = _month(month)
    rows = silver.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(end)))
    spend = rows.groupBy("customer_id").agg(F.sum(minor_units("amount", settings.money_scale)).alias("next_spend"))
    both = active.join(spend, "customer_id", "left").na.fill(0, ["next_spend"])
    ranked = with_rank(both, [F.col("next_spend"), F.col("customer_id")])
    moved = ranked.withColumn("next_tier", _tier("next_spend", quarter_limits(ranked, "next_spend")))
    step = F.signum(F.col("next_tier") - F.col("tier")).cast("int")
    return moved.withColumn("move", F.array(*map(F.lit, MOVES))[step + 1]).drop("rank", "next_spend")


def class_shares(moved: DataFrame) -> dict[str, float]:
    """Share of each move among the given customers; one more of each is counted, so none is zero."""
    counts = {r["move"]: r["count"] for r in moved.groupBy("move").count().collect()}
    total = sum(counts.values()) + len(MOVES)
    return {move: (counts.get(move, 0) + 1) / total for move in MOVES}


def fit_moves(moved: DataFrame) -> LogisticRegressionModel | None:
    """Multinomial logistic regression of the move; None when fewer than two kinds of moves were seen."""
    data = moved.select(array_to_vector("inputs").alias("features"), (F.signum(F.col("next_tier") - F.col("tier")) + 1).alias("label"))
    if data.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(family="multinomial", regParam=1e-3, maxIter=200).fit(data)


def predict_moves(active: DataFrame, model: LogisticRegressionModel | None, shares: dict[str, float]) -> DataFrame:
    """Add predicted, p_downgrade, p_stable and p_upgrade, which add up to 1."""
    usual = [F.lit(shares[move]) for move in MOVES]
    if model is None:
        scored, known = active, F.array(*usual)
    else:
        scored = model.transform(active.withColumn("features", array_to_vector("inputs")))
        known = vector_to_array("probability")
    scored = scored.withColumn("known", known)
    # A class that was never seen has no entry when it comes last.
    parts = [F.coalesce(F.get("known", F.lit(i)), F.lit(0.0)) * (1 - SHARE_WEIGHT) + share * SHARE_WEIGHT for i, share in enumerate(usual)]
    scored = scored.select(*active.columns, *[p.alias(name) for p, name in zip(parts, PROBABILITIES, strict=True)])
    best = F.greatest(*PROBABILITIES)
    likeliest = F.when(F.col("p_stable") == best, "STABLE").when(F.col("p_downgrade") == best, "DOWNGRADE").otherwise("UPGRADE")
    return scored.withColumn("predicted", likeliest)


def judge_moves(predicted: DataFrame, shares: dict[str, float]) -> DataFrame:
    """One row: customers, log loss and accuracy of the predictions, and the same for the plain class shares."""
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in zip(MOVES, range(3)) for x in pair]), F.col("move"))
    given = F.array(*PROBABILITIES)[chance]
    usual = F.array(*[F.lit(shares[move]) for move in MOVES])[chance]
    return predicted.agg(
        F.count(F.lit(1)).alias("customers"), F.avg(-F.log(given)).alias("log_loss"), F.avg(-F.log(usual)).alias("share_log_loss"),
        F.avg((F.col("predicted") == F.col("move")).cast("double")).alias("accuracy"),
        F.avg((F.col("move") == max(shares, key=shares.get)).cast("double")).alias("share_accuracy"),
    )
