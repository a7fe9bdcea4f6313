"""How likely a customer with given features is to hold a loan, from models that never saw that customer."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from cardlens.operators import clustering
from cardlens.operators.features import FEATURE_COLUMNS
from cardlens.operators.ranking import with_rank

INPUTS = tuple(c for c in FEATURE_COLUMNS if c not in ("has_loan", "n_loans"))
LEVELLED = 3.0  # inputs are held within this many deviations, so one huge spender does not tilt a fold


def fold_of(customer_id: Column | str, folds: int, seed: int) -> Column:
    """The fold of a customer, from the id alone."""
    return F.pmod(F.xxhash64(customer_id, F.lit(seed)), F.lit(folds)).cast("int")


def loan_vectors(features: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """customer_id, has_loan, fold and the standardised inputs; missing values become medians.

    Neither has_loan nor n_loans is among the inputs or shapes their scaling.
    """
    scaler = clustering.fit_scaler(features, INPUTS)
    vector = F.transform(scaler.vector(), lambda x: F.greatest(F.lit(-LEVELLED), F.least(F.lit(LEVELLED), x)))
    return features.select("customer_id", "has_loan", fold_of("customer_id", folds, seed).alias("fold"), array_to_vector(vector).alias("inputs"))


def fit_folds(vectors: DataFrame, folds: int = 5) -> list[LogisticRegressionModel | float]:
    """For every fold a model of all others; where these are all alike, their share of loan holders."""
    models: list[LogisticRegressionModel | float] = []
    for fold in range(folds):
        others = vectors.where(F.col("fold") != fold).withColumn("label", F.col("has_loan").cast("double"))
        share = others.agg(F.avg("label")).first()[0] or 0.0
        regression = LogisticRegression(featuresCol="inputs", regParam=1e-2, maxIter=100)
        models.append(regression.fit(others) if 0 < share < 1 else share)
    return models


def score_folds(vectors: DataFrame, models: list[LogisticRegressionModel | float]) -> DataFrame:
    """Add loan_score from the model that was not fitted on the customer's fold.

    Scores are rounded to eight decimals, beyond the order in which a cluster happens to add numbers up.
    """
    parts = []
    for fold, model in enumerate(models):
        mine = vectors.where(F.col("fold") == fold)
        score = F.lit(float(model)) if isinstance(model, float) else vector_to_array("probability")[1]
        scored = mine if isinstance(model, float) else model.transform(mine)
        parts.append(scored.select(*vectors.columns, F.round(score, 8).alias("loan_score")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def rank_candidates(scored: DataFrame) -> DataFrame:
    """customer_id, has_loan, loan_score and candidate_rank: 1 for the likeliest customer without a loan, NULL for holders."""
    plain = scored.select("customer_id", "has_loan", "loan_score")
    ranked = with_rank(plain.where("has_loan = 0"), [F.col("loan_score").desc(), F.col("customer_id")], "candidate_rank")
    return ranked.unionByName(plain.where("has_loan <> 0").withColumn("candidate_rank", F.lit(None).cast("long")))


def separation(scored: DataFrame) -> float:
    """Chance that a loan holder scores above another customer (area under the ROC curve), all judged unseen."""
    data = scored.select(F.col("loan_score"), F.col("has_loan").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="loan_score").evaluate(data)
