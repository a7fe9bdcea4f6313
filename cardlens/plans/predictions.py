"""Prediction jobs: next month's spending tier, and loan candidates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.config import DEFAULT_SETTINGS
from cardlens.operators import loans, tiers
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import new_folder, publish, write_and_reload

log = logging.getLogger(__name__)


def predict_spending_tier(spark: SparkSession, root: str) -> DataFrame:
    """Whether each active customer's spending tier goes up, stays or drops next month.

    The model learns from the first to the second month and predicts from the second to the third.  Keeps the fitted model and writes
    its log loss and accuracy beside the plain class shares, and the counts of predicted against actual moves.
    """
    layers = Layers(spark, root, DEFAULT_SETTINGS)
    first, second, third = layers.settings.months
    silver, customers, out = layers.silver_transactions, layers.silver_customers, new_folder(spark, "tier-model")
    past = tiers.active_customers(silver, customers, first)
    past = write_and_reload(tiers.with_next_tier(past, silver, second), "tier-moves")
    model, shares = tiers.fit_moves(past), tiers.class_shares(past)
    if model is not None:
        model.save(f"{out}/model")
    current = tiers.active_customers(silver, customers, second)
    predicted = tiers.with_next_tier(tiers.predict_moves(current, model, shares), silver, third)
    table = write_and_reload(predicted.select(
        "customer_id", F.col("tier").alias("december_tier"), F.col("next_tier").alias("january_tier"), F.col("move"),
        "predicted", *tiers.PROBABILITIES), "tier-predictions")
    report = publish(tiers.judge_moves(table, shares), "tier-report").first()
    publish(table.groupBy("predicted", F.col("move").alias("actual")).count(), "tier-confusion")
    log.info("tiers of %d customers: %s", report["customers"], report)
    return table.select("customer_id", "december_tier", "january_tier", F.col("move").alias("actual"),
                        "predicted", "p_upgrade", "p_stable", "p_downgrade")


def score_loan_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Individuals by how likely they are to take a loan, each scored by a model not fitted on them.

    Keeps the fitted models and writes how well the scores part loan holders from others.
    """
    layers, out = Layers(spark, root, DEFAULT_SETTINGS), new_folder(spark, "loan-models")
    features = write_and_reload(layers.customer_features.where("individual = 'Y'"), "features")
    vectors = write_and_reload(loans.loan_vectors(features), "loan-vectors")
    models = loans.fit_folds(vectors)
    for fold, model in enumerate(models):
        if not isinstance(model, float):
            model.save(f"{out}/fold-{fold}")
    scored = write_and_reload(loans.score_folds(vectors, models), "loan-scores")
    separated = loans.separation(scored)
    spark.createDataFrame([(separated, scored.count())], "area_under_roc double, customers long").write.parquet(f"{out}/report")
    log.info("loan scores: a holder scores above another customer with a chance of %.3f", separated)
    return publish(loans.rank_candidates(scored), "loan-candidates")
