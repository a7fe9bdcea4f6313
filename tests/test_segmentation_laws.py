"""Laws of the fitted segmentation on the test tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import clustering
from cardlens.plans import jobs, segmentation
from cardlens.plans.layers import Layers


def test_population_removes_at_most_one_percent(spark, sf001):
    feats = jobs.build_customer_features(spark, sf001)
    candidates = feats.where(F.col("individual") == "Y").count()
    kept = segmentation.select_cluster_population(spark, sf001).count()
    assert candidates - kept <= 0.01 * candidates


def test_segments_are_stable_and_nearest_mean(spark, sf001):
    first = {r.customer_id: (r.cluster, r.cluster_name) for r in segmentation.segment_customers(spark, sf001).collect()}
    second = {r.customer_id: (r.cluster, r.cluster_name) for r in segmentation.segment_customers(spark, sf001).collect()}
    assert first == second
    assert {c for c, _ in first.values()} == {0, 1, 2, 3}
    names = {}
    for c, n in first.values():
        names.setdefault(c, set()).add(n)
    assert all(len(v) == 1 for v in names.values())
    assert len({next(iter(v)) for v in names.values()}) == 4
    assert set().union(*names.values()) <= {p for p, _ in clustering.PERSONAS}

    _, vectors = segmentation.population_vectors(Layers(spark, sf001))
    rows = vectors.collect()
    assert {r.customer_id for r in rows} == set(first)
    x = np.array([r.v for r in rows])
    lab = np.array([first[r.customer_id][0] for r in rows])
    means = np.array([x[lab == k].mean(0) for k in range(4)])
    nearest = ((x[:, None, :] - means[None, :, :]) ** 2).sum(-1).argmin(1)
    assert (nearest == lab).mean() >= 0.99


def test_gmm_confidence_share_in_range(spark, sf001):
    r = segmentation.gmm_confidence(spark, sf001).first()
    assert 0 <= r.confident <= r.customers and 0.0 <= r.confident_share <= 1.0


def test_density_sweep_shares_are_consistent(spark, sf001):
    for r in segmentation.density_sweep(spark, sf001).collect():
        assert r.groups >= 0 and 0.0 <= r.noise_share <= 1.0 and 0.0 <= r.largest_share <= 1.0
        assert r.largest_share <= 1.0 - r.noise_share + 1e-12


def test_fits_for_several_k_share_one_pass_over_the_distances(spark, sf001, monkeypatch):
    calls, shared = [], clustering.silhouettes

    def recorded(vectors, labels, *options):
        calls.append((vectors, list(labels)))
        return shared(vectors, labels, *options)

    monkeypatch.setattr(clustering, "silhouettes", recorded)
    rows = segmentation.select_k(spark, sf001, ks=(2, 4)).collect()
    assert [len(labels) for _, labels in calls] == [2]
    (assigned, labels), = calls
    apart = [clustering.silhouette(assigned, label).first() for label in labels]
    assert [r.silhouette for r in rows] == pytest.approx([a.silhouette for a in apart], rel=1e-9)
    assert [r.k for r in rows] == [a.clusters for a in apart] == [2, 4]
