"""One saved segment model: scoring, reports on the published table and moves between periods."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import clustering
from cardlens.operators.features import FEATURE_COLUMNS
from cardlens.plans import segmentation
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import new_folder, write_and_reload


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers(spark, sf001)


@pytest.fixture(scope="module")
def features(layers):
    return write_and_reload(layers.customer_features, "features-test")


def test_scores_come_from_the_saved_model_alone(spark, sf001, layers, features):
    out = new_folder(spark, "model-test")
    population, table = segmentation.publish_segments(features, out)
    model = clustering.SegmentModel.load(spark, f"{out}/model")
    fitted = {r.customer_id: (r.cluster, r.cluster_name) for r in table.collect()}
    again = {r.customer_id: (r.cluster, r.cluster_name) for r in model.assign(population).collect()}
    assert again == fitted
    scored = {r.customer_id: tuple(r)[1:] for r in segmentation.score_customers(spark, sf001).collect()}
    later = layers.later_features.where("individual = 'Y'")
    assert set(scored) == {r.customer_id for r in later.select("customer_id").collect()}
    assert all(0 <= near <= following for _, _, near, following in scored.values())
    few = {r.customer_id: tuple(r)[1:] for r in model.assign(later.where(F.xxhash64("customer_id") % 5 == 0)).collect()}
    assert few and all(scored[c][:2] == row[:2] and scored[c][2] == pytest.approx(row[2]) for c, row in few.items())


def test_later_features_cover_the_later_window_only(layers):
    later = layers.later_features
    assert later.columns == ["customer_id", "individual", *FEATURE_COLUMNS]
    rows = layers.tables.later_transactions().where("txn_date between '2026-02-01' and '2026-04-08'")
    assert later.join(rows, "customer_id", "left_anti").where("transaction_count = 0").isEmpty()


def test_reports_add_up_to_the_fitted_population(spark, sf001, features):
    card = segmentation.report_fitted_segments(spark, sf001).orderBy("cluster").collect()
    totals = clustering.select_population(features).selectExpr("count(*)", "sum(total_spend)", "sum(transaction_count)").first()
    assert [r.cluster for r in card] == [0, 1, 2, 3] and len({r.cluster_name for r in card}) == 4
    assert sum(r.customers for r in card) == totals[0] and sum(r.transaction_count for r in card) == totals[2]
    assert sum(r.total_spend for r in card) == pytest.approx(totals[1]) and sum(r.pct for r in card) == pytest.approx(100)
    # a share is NULL where no row of the segment counts for it, as on the scorecard of given segments
    assert all(share is None or 0 <= share <= 100 for r in card for share in (r.home_pct, r.recurring_pct))


def test_moves_cover_everyone_and_a_refit_moves_nobody(spark, layers, features):
    later = write_and_reload(layers.later_features, "later-test")
    matrix, customers = segmentation.segment_moves(features, later)
    found = {(r.old_segment, r.new_segment): r for r in matrix.collect()}
    assert len(found) == 24
    old, new = ({r.customer_id for r in f.where("individual = 'Y'").collect()} for f in (features, later))
    assert sum(r.customers for r in found.values() if r.old_segment == "absent") == len(new - old)
    assert sum(r.customers for r in found.values() if r.new_segment == "absent") == len(old - new)
    assert sum(r.customers for r in found.values()) == len(old | new) == customers.count()
    for segment in {r.old_segment for r in found.values() if r.customers}:
        assert sum(r.share for r in found.values() if r.old_segment == segment) == pytest.approx(1)
    same, _ = segmentation.segment_moves(features, features)
    assert same.where("old_segment <> new_segment and customers > 0").isEmpty()


def test_centres_are_matched_at_least_total_distance():
    earlier = np.array([[0.0], [10.0], [11.0]])
    assert clustering.match_centres(earlier, np.array([[10.4], [0.2], [9.0]])) == (2, 0, 1)


def test_planted_clusters_get_the_fitting_names(spark):
    signs = {"a": {"transaction_count": 90.0, "unique_merchants": 40.0}, "b": {"has_loan": 1.0, "n_loans": 3.0, "tenure_years": 30.0},
             "c": {"avg_transaction_amount": 900.0, "transaction_count": 2.0}, "d": {"digital_share": 0.9, "total_spend": 5.0, "transaction_count": 5.0}}
    usual = dict.fromkeys(FEATURE_COLUMNS, 0.0) | {"transaction_count": 30.0, "total_spend": 900.0, "avg_transaction_amount": 30.0}
    rows = [(f"{name}{n}", i, name, *(usual | signs[name]).values()) for i, name in enumerate(signs) for n in range(5)]
    frame = spark.createDataFrame(rows, "customer_id string, cluster int, cluster_name string, " + ", ".join(f"{c} double" for c in usual))
    named = {r.cluster_name: r.persona for r in clustering.name_segments(frame).collect()}
    assert named == dict(zip("abcd", [name for name, _ in clustering.PERSONAS], strict=True))
