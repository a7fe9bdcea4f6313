"""Laws of the prediction jobs and of distributed ranks."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cardlens.operators import loans, tiers
from cardlens.operators.ranking import quarter_limits, with_rank
from cardlens.plans import predictions
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import write_and_reload


@pytest.fixture(scope="module")
def tenth():
    from tests.conftest import data_root

    return f"{data_root()}/sf0.1"


def test_ranks_have_no_gaps_and_follow_the_order(spark):
    rng = random.Random(2)
    rows = [(n, float(rng.randrange(20))) for n in range(3000)]
    ranked = with_rank(spark.createDataFrame(rows, "id int, value double").repartition(7), [F.col("value").desc(), F.col("id")])
    found = [r.id for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert found == [n for n, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert {r["rank"] for r in ranked.collect()} == set(range(1, 3001))
    assert with_rank(spark.createDataFrame([], "id int"), [F.col("id")]).count() == 0


@pytest.mark.parametrize("values", [[5], [1, 1], [3, 1, 2], [0, 0, 0, 7], list(range(101)), [1, 2] * 50])
def test_tiers_are_quarters_by_lower_values(spark, values):
    frame = spark.createDataFrame(list(enumerate(values)), "id int, value long")
    limits = quarter_limits(with_rank(frame, [F.col("value"), F.col("id")]), "value")
    for value in values:
        assert 1 + sum(value > limit for limit in limits) == 1 + 4 * sum(v < value for v in values) // len(values)


def test_tier_moves_by_hand(spark):
    silver = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0), ("x", 99.0), (None, 50.0)], "customer_id string, amount double"
    ).withColumn("txn_date", F.lit("2025-12-31").cast("date"))
    later = spark.createDataFrame([("d", 1.0), ("a", 9.0), ("a", 0.5)], "customer_id string, amount double").withColumn("txn_date", F.lit("2026-01-01").cast("date"))
    customers = spark.createDataFrame([(c, "N" if c == "x" else "Y") for c in "abcdxe"], "customer_id string, individual string")
    active = tiers.active_customers(silver.unionByName(later), customers, (2025, 12))
    moved = tiers.with_next_tier(active, silver.unionByName(later), (2026, 1))
    assert {r.customer_id: (r.tier, r.next_tier, r.move) for r in moved.collect()} == {
        "a": (1, 4, "UPGRADE"), "b": (2, 1, "DOWNGRADE"), "c": (3, 1, "DOWNGRADE"), "d": (4, 3, "DOWNGRADE")}


def test_tier_predictions_beat_class_shares_and_ignore_january(spark, tenth):
    rows = {r.customer_id: r for r in predictions.predict_spending_tier(spark, tenth).collect()}
    layers = Layers(spark, tenth)
    past_silver = write_and_reload(layers.silver_transactions.where("txn_date < '2026-01-01'"), "until-december")
    past = tiers.active_customers(past_silver, layers.silver_customers, (2025, 11))
    past = write_and_reload(tiers.with_next_tier(past, past_silver, (2025, 12)), "moves-test")
    shares = tiers.class_shares(past)
    current = tiers.active_customers(past_silver, layers.silver_customers, (2025, 12))
    again = tiers.predict_moves(current, tiers.fit_moves(past), shares).collect()
    assert len(again) == len(rows) > 1000
    for r in again:
        row = rows[r.customer_id]
        assert (r.p_upgrade, r.p_stable, r.p_downgrade) == pytest.approx((row.p_upgrade, row.p_stable, row.p_downgrade), abs=1e-4)
        assert row.p_upgrade + row.p_stable + row.p_downgrade == pytest.approx(1)
    chance = {"UPGRADE": "p_upgrade", "STABLE": "p_stable", "DOWNGRADE": "p_downgrade"}
    loss = -sum(math.log(r[chance[r.actual]]) for r in rows.values()) / len(rows)
    assert loss < 0.95 * -sum(math.log(shares[r.actual]) for r in rows.values()) / len(rows)
    assert all(r.predicted == max(chance, key=lambda move: r[chance[move]]) for r in rows.values())


def test_few_or_alike_moves_still_give_probabilities(spark):
    moved = spark.createDataFrame([("a", 1, 1, "STABLE", [0.0, 1.0])], "customer_id string, tier int, next_tier int, move string, inputs array<double>")
    for known in (moved, moved.limit(0)):
        (row,) = tiers.predict_moves(moved, tiers.fit_moves(known), tiers.class_shares(known)).collect()
        assert row.p_upgrade + row.p_stable + row.p_downgrade == pytest.approx(1) and row.predicted == "STABLE"


def test_loan_scores_are_unseen_and_ranked(spark, tenth):
    table = predictions.score_loan_candidates(spark, tenth).collect()
    candidates = sorted((r for r in table if not r.has_loan), key=lambda r: r.candidate_rank)
    assert [r.candidate_rank for r in candidates] == list(range(1, len(candidates) + 1))
    assert candidates == sorted(candidates, key=lambda r: (-r.loan_score, r.customer_id))
    assert all(r.candidate_rank is None for r in table if r.has_loan)
    holders = sum(r.has_loan for r in table) / len(table)
    assert len(table) > 1000 and abs(sum(r.loan_score for r in table) / len(table) - holders) < 0.03


def test_own_loan_data_never_changes_the_own_score(spark, sf001):
    features = write_and_reload(Layers(spark, sf001).customer_features.where("individual = 'Y'"), "features-test")
    mine = loans.fold_of("customer_id", 5, 42) == 2
    turned = features.withColumn("has_loan", F.when(mine, 1 - F.col("has_loan")).otherwise(F.col("has_loan"))).withColumn("n_loans", F.lit(9).cast("short"))

    def scores(table):
        vectors = loans.loan_vectors(table)
        return {r.customer_id: r.loan_score for r in loans.score_folds(vectors, loans.fit_folds(vectors)).where("fold = 2").collect()}

    first, second = scores(features), scores(turned)
    assert len(first) > 50 and second == pytest.approx(first, abs=1e-6)


def test_everyone_alike_scores_the_share(spark):
    vectors = spark.createDataFrame([(str(n), 0, n % 5) for n in range(10)], "customer_id string, has_loan int, fold int")
    scored = loans.score_folds(vectors, loans.fit_folds(vectors))
    assert {r.loan_score for r in scored.collect()} == {0.0}
