"""Segmentation models do not depend on storage layout, and can be reloaded."""

import random

from cardlens.operators import clustering
from cardlens.operators.geography import geo_features
from cardlens.plans.workspace import new_folder


def test_same_segments_for_any_partitioning(spark):
    rng = random.Random(5)
    rows = [(str(n), [rng.gauss(n % 3, 1.0), rng.gauss(0, 1.0), rng.random()]) for n in range(400)]
    frame = spark.createDataFrame(rows, "customer_id string, v array<double>")
    found = []
    for partitions in (2, 3, 5, 8):
        model = clustering.fit_kmeans(frame.repartition(partitions), 4)
        found.append({r.customer_id: r.cluster for r in clustering.assign(model, frame).collect()})
    assert all(f == found[0] for f in found)


def test_reloaded_model_reproduces_the_segments(spark):
    rng = random.Random(6)
    columns = ("a", "b")
    rows = [(str(n), rng.gauss(n % 2 * 5, 1.0), None if n % 7 == 0 else rng.random()) for n in range(100)]
    features = spark.createDataFrame(rows, "customer_id string, a double, b double")
    scaler = clustering.fit_scaler(features, columns)
    vectors = clustering.standardize(features, scaler)
    fitted = clustering.fit_kmeans(vectors, 3)
    model = clustering.SegmentModel(scaler, tuple(tuple(map(float, c)) for c in fitted.clusterCenters()), ("x", "y", "z"))
    folder = new_folder(spark, "fitted")
    model.save(spark, folder)
    expected = {r.customer_id: r.cluster for r in clustering.assign(fitted, vectors).collect()}
    found = clustering.SegmentModel.load(spark, folder).assign(features).collect()
    assert {r.customer_id: r.cluster for r in found} == expected
    assert all(r.cluster_name == "xyz"[r.cluster] and 0 <= r.distance <= r.next_distance for r in found)


def test_geo_features_by_hand(spark):
    rows = [
        ("c", " portland ME", "A", 30.0), ("c", "PORTLAND ME", "B", 10.0), ("c", "BostonMA", "A", 60.0),
        ("c", "800-555-0100MA", None, 20.0), ("c", "NA", "Z", 99.0), ("d", None, "Y", 1.0), (None, "Bath ME", "Q", 5.0),
    ]
    silver = spark.createDataFrame(rows, "customer_id string, city_state string, merchant string, amount double")
    silver = silver.selectExpr("*", "date'2025-12-01' as txn_date")
    found = {r.customer_id: tuple(r)[1:] for r in geo_features(silver).collect()}
    assert found == {"c": (40 / 120, 2, 1 / 2), "d": (None, 0, None), None: (1.0, 1, 0.0)}
