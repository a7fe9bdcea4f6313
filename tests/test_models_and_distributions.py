"""Segmentation indices and distribution summaries against brute-force NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.operators import approx, clustering, distributions
from cardlens.plans import jobs


def _planted(spark, per=30, dims=4, seed=7):
    """Four well-separated blobs, made up for the test."""
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0, 0], [8, 0, 0, 0], [0, 8, 0, 0], [0, 0, 8, 0]], dtype=float)[:, :dims]
    rows, labels = [], []
    for k, c in enumerate(centres):
        pts = c + rng.normal(scale=0.5, size=(per, dims))
        for p in pts:
            rows.append((f"c{len(rows)}", k, [float(x) for x in p]))
            labels.append(k)
    return spark.createDataFrame(rows, "customer_id string, cluster int, v array<double>"), np.array(
        [r[2] for r in rows]), np.array(labels)


def _brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def _brute_db_ch(x, lab):
    ks = sorted(set(lab))
    cents = np.array([x[lab == k].mean(0) for k in ks])
    spread = np.array([np.sqrt(((x[lab == k] - cents[i]) ** 2).sum(1)).mean() for i, k in enumerate(ks)])
    db = np.mean([max((spread[i] + spread[j]) / np.linalg.norm(cents[i] - cents[j])
                      for j in range(len(ks)) if j != i) for i in range(len(ks))])
    g = x.mean(0)
    b = sum((lab == k).sum() * ((cents[i] - g) ** 2).sum() for i, k in enumerate(ks))
    w = sum(((x[lab == k] - cents[i]) ** 2).sum() for i, k in enumerate(ks))
    n, k = len(x), len(ks)
    return db, (b / (k - 1)) / (w / (n - k))


@pytest.mark.parametrize("block_size", [5, 60, 10_000])
def test_silhouette_is_the_same_in_blocks_of_any_size(spark, block_size):
    rng = np.random.default_rng(3)
    x, lab = rng.normal(size=(90, 3)), np.append(rng.integers(0, 3, 89), 7)
    df = spark.createDataFrame([(int(k), [float(c) for c in p]) for k, p in zip(lab, x)], "cluster int, v array<double>")
    assert clustering.silhouette(df, block_size=block_size).first().silhouette == pytest.approx(_brute_silhouette(x, lab), rel=1e-9)


def test_silhouettes_of_several_segmentations_share_their_distances(spark):
    rng = np.random.default_rng(4)
    x, labels = rng.normal(size=(1500, 3)), [rng.integers(0, k, 1500) for k in (2, 5)]
    rows = [(int(a), int(b), [float(c) for c in p]) for a, b, p in zip(*labels, x)]
    df = spark.createDataFrame(rows, "few int, many int, v array<double>")
    found = clustering.silhouettes(df, ["few", "many"], block_size=400).first()
    assert found.silhouettes == pytest.approx([_brute_silhouette(x, lab) for lab in labels], rel=1e-9)
    assert (found.customers, found.clusters) == (1500, [2, 5])


def test_cells_in_a_long_chain_are_one_group(spark):
    # a diagonal of 300 cells, a separate dense cell and a sparse one; the spread makes a cell 1 wide
    points = [(n + 0.5, n + 0.5) for n in range(300) for _ in range(2)] + [(250.5, 3.5)] * 5 + [(3.5, 250.5)]
    df = spark.createDataFrame(points, "x double, y double")
    size = 1 / float(np.std([x for x, _ in points]))
    ratio = float(np.std([x for x, _ in points])) / float(np.std([y for _, y in points]))
    df = df.withColumn("y", F.col("y") * ratio)
    one, two, none = clustering.dense_groups(df, [(size, 2), (size, 5), (size, 99)]).collect()
    assert (one.groups, one.customers) == (2, 606) and one.largest_share == pytest.approx(600 / 606) and one.noise_share == pytest.approx(1 / 606)
    assert (two.groups, two.largest_share) == (1, pytest.approx(5 / 606))
    assert (none.groups, none.largest_share, none.noise_share) == (0, 0.0, 1.0)
    empty = clustering.dense_groups(df.limit(0), [(0.5, 2)]).first()
    assert (empty.groups, empty.largest_share, empty.customers) == (0, None, 0)


def test_indices_match_brute_force(spark):
    df, x, lab = _planted(spark)
    sil = clustering.silhouette(df, "cluster", block_size=37).first()
    assert sil.silhouette == pytest.approx(_brute_silhouette(x, lab), rel=1e-9)
    assert (sil.customers, sil.clusters) == (len(x), 4)
    db_want, ch_want = _brute_db_ch(x, lab)
    assert clustering.davies_bouldin(df, "cluster", 4).first().davies_bouldin == pytest.approx(db_want, rel=1e-9)
    assert clustering.calinski_harabasz(df, "cluster", 4).first().calinski_harabasz == pytest.approx(ch_want, rel=1e-9)


def test_singleton_cluster_scores_zero(spark):
    rows = [("a", 0, [0.0]), ("b", 0, [1.0]), ("c", 1, [10.0])]
    df = spark.createDataFrame(rows, "customer_id string, cluster int, v array<double>")
    x = np.array([[0.0], [1.0], [10.0]])
    assert clustering.silhouette(df).first().silhouette == pytest.approx(_brute_silhouette(x, np.array([0, 0, 1])))


def test_kmeans_recovers_planted_blobs(spark):
    df, _, lab = _planted(spark)
    model = clustering.fit_kmeans(df, 4, seed=42)
    got = clustering.assign(model, df, keep=("customer_id", "cluster")).collect()
    pairs = {(r.cluster, r["cluster"]) for r in got}
    assigned = {}
    for r in clustering.assign(model, df, keep=("customer_id",)).collect():
        assigned[r.customer_id] = r.cluster
    truth = {f"c{i}": int(k) for i, k in enumerate(lab)}
    mapping = {}
    for cid, k in truth.items():
        mapping.setdefault(k, set()).add(assigned[cid])
    assert all(len(v) == 1 for v in mapping.values())
    assert len({next(iter(v)) for v in mapping.values()}) == 4
    assert pairs


def test_scaler_imputes_median_and_uses_population_sd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (5.0,)], "f double")
    scaler = clustering.fit_scaler(df, ["f"])
    assert scaler.medians == (2.0,)
    vals = np.array([1.0, 2.0, 2.0, 5.0])
    assert scaler.means[0] == pytest.approx(vals.mean())
    assert scaler.stds[0] == pytest.approx(vals.std())


def test_histogram_box_and_density_brute_force(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(2.0, 20.0, size=500), 2)
    df = spark.createDataFrame([("s", float(v)) for v in values] + [("c", 4.0), ("c", 4.0)],
                               "series string, value double")
    hist = {(r.series, r.bin): r for r in distributions.histogram(df, 50).collect()}
    lo, hi = values.min(), values.max()
    width = (hi - lo) / 50
    want = np.minimum(np.floor((values - lo) / width).astype(int) + 1, 50)
    for b in range(1, 51):
        assert hist[("s", b)]["count"] == int((want == b).sum())
    assert hist[("c", 1)]["count"] == 2 and hist[("c", 2)]["count"] == 0

    box = {r.series: r for r in distributions.box_summary(df).collect()}["s"]
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = values[(values >= q1 - 1.5 * iqr) & (values <= q3 + 1.5 * iqr)]
    assert (box.q1, box.median, box.q3) == pytest.approx((q1, med, q3))
    assert (box.whisker_low, box.whisker_high) == pytest.approx((inside.min(), inside.max()))
    assert box.outliers == len(values) - len(inside)

    dens = [r for r in distributions.density_curve(df, 200).collect() if r.series == "s"]
    h = values.std(ddof=1) * len(values) ** (-0.2)
    for r in dens[::37]:
        want_d = np.exp(-0.5 * ((r.x - values) / h) ** 2).sum() / (len(values) * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want_d, rel=1e-9)
    xs = np.array([r.x for r in dens])
    ys = np.array([r.density for r in dens])
    assert len(dens) == 200 and 0.8 < np.trapezoid(ys, xs) <= 1.0


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    silver = jobs.build_silver_transactions(spark, sf001)
    amounts = np.sort(np.array([r.amount for r in silver.select("amount").collect()]))
    n = len(amounts)
    for r in approx.approx_quantiles(silver, "amount").collect():
        lo = np.searchsorted(amounts, r.value, side="left") + 1
        hi = np.searchsorted(amounts, r.value, side="right")
        target = r.p * n
        assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= 0.005 * n


def test_approximate_reach_close_to_exact(spark, sf001):
    scoped = jobs.scope_report_transactions(spark, sf001)
    exact = {r.merchant: r.n for r in scoped.groupBy("merchant").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in jobs.approx_merchant_reach(spark, sf001).collect():
        want = exact[r.merchant]
        if want < 100:
            assert r.approx_customers == want
        else:
            assert abs(r.approx_customers - want) <= 0.05 * want


def test_exact_quantiles_match_numpy_with_ties_and_tiny_series(spark):
    rng = np.random.default_rng(11)
    cont = rng.normal(size=3000)
    ties = rng.integers(0, 5, size=2000).astype(float)
    rows = [("cont", float(x)) for x in cont] + [("ties", float(x)) for x in ties] + [("one", 7.0)]
    rows += [("two", 1.0), ("two", 4.0)]
    df = spark.createDataFrame(rows, "series string, value double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.series, r.p): r.value for r in distributions.exact_quantiles(df, probs, accuracy=100).collect()}
    for name, data in (("cont", cont), ("ties", ties), ("one", np.array([7.0])), ("two", np.array([1.0, 4.0]))):
        for p in probs:
            assert got[(name, p)] == pytest.approx(float(np.quantile(data, p)), abs=1e-12), (name, p)


def test_approximate_daily_actives_close_to_exact(spark, sf001):
    silver = jobs.build_silver_transactions(spark, sf001).where(F.col("txn_date").isNotNull())
    exact = {r.txn_date: r.n for r in silver.groupBy("txn_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = jobs.approx_daily_active_customers(spark, sf001).collect()
    assert {r.txn_date for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_customers - exact[r.txn_date]) <= 0.03 * exact[r.txn_date]
