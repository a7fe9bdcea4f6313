"""Customer segmentation: population, scaling, K-Means, quality indices, personas.

Vectors are ``array<double>`` columns so that distances stay JVM-side
expressions; they are converted to MLlib vectors only to fit models.  Every
statistic that reaches the driver is model-sized (per feature or per
cluster), never per customer.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import GaussianMixture, KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cardlens.functions.components import smallest_reachable
from cardlens.plans.broadcast import with_one_row
from cardlens.plans.workspace import write_and_reload
from cardlens.operators.distributions import exact_quantiles
from cardlens.operators.features import FEATURE_COLUMNS
from cardlens.operators.segments import segment_profiles

# Persona names, and the signature of each: (feature, weight) pairs whose
# weighted z-scores say how well a cluster fits the persona.
PERSONAS: tuple[tuple[str, tuple[tuple[str, float], ...]], ...] = (
    ("Frequent Daily Shoppers", (("transaction_count", 1.0), ("unique_merchants", 1.0))),
    ("Borrowers with Long Ties", (("has_loan", 1.0), ("n_loans", 1.0), ("tenure_years", 0.5))),
    ("Rare but Large Purchases", (("avg_transaction_amount", 1.0), ("transaction_count", -1.0))),
    ("Quiet Online Customers", (("digital_share", 1.0), ("total_spend", -1.0), ("transaction_count", -0.5))),
)

# Reduced feature sets compared against the full 55: without the 12 product
# and service indicators and the two gender indicators (41), and without the
# 8 least common category shares as well (33).
INDICATOR_FEATURES = (
    "is_male", "is_female", "has_deposit", "has_loan", "has_creditcard", "has_atm", "has_debit",
    "is_primary", "is_wealth", "is_payroll", "is_pling", "is_able",
)
MINOR_SHARES = (
    "pets_share", "home_share", "automotive_share", "clothing_share", "personal_care_share",
    "transport_share", "government_share", "electronics_share",
)
FEATURES_41 = tuple(c for c in FEATURE_COLUMNS if c not in INDICATOR_FEATURES
                    and c not in ("dec_to_nov_avg_amount_ratio", "jan_to_dec_avg_amount_ratio"))
FEATURES_33 = tuple(c for c in FEATURES_41 if c not in MINOR_SHARES)
FEATURE_SETS = {"all_55": FEATURE_COLUMNS, "reduced_41": FEATURES_41, "reduced_33": FEATURES_33}


# Population -----------------------------------------------------------------

@dataclass(frozen=True)
class OutlierRule:
    """Drop candidates above the given quantile of spend or of transaction count."""

    quantile: float = 0.999
    accuracy: int = 100_000
    columns: tuple[str, ...] = ("total_spend", "transaction_count")


def select_population(features: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Individuals from the feature table minus extreme spenders and heavy users.

    A candidate is removed when any rule column lies strictly above that
    column's ``quantile`` (0.999 by default), so at most about 0.1% per column
    is removed.  Thresholds are one global aggregate joined back as one row.
    """
    candidates = features.where(F.col("individual") == "Y")
    limits = candidates.agg(*[
        F.percentile_approx(F.col(c).cast("double"), rule.quantile, rule.accuracy).alias(f"_cap_{c}")
        for c in rule.columns
    ])
    joined = with_one_row(candidates, limits)
    keep = F.lit(True)
    for c in rule.columns:
        keep = keep & ~(F.col(c).cast("double") > F.col(f"_cap_{c}"))
    return joined.where(keep).drop(*[f"_cap_{c}" for c in rule.columns])


# Scaling --------------------------------------------------------------------

@dataclass(frozen=True)
class Scaler:
    """Per-feature median (for NULLs), mean and population deviation."""

    columns: tuple[str, ...]
    medians: tuple[float | None, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def vector(self) -> Column:
        """The standardised feature vector as an array<double> column."""
        parts = []
        for c, med, mu, sd in zip(self.columns, self.medians, self.means, self.stds):
            value = F.coalesce(F.col(c).cast("double"), F.lit(med if med is not None else 0.0))
            parts.append(((value - F.lit(mu)) / F.lit(sd)) if sd and sd > 0 else F.lit(0.0))
        return F.array(*parts)


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Write a scaler as a small table, one row per feature."""
    rows = list(zip(range(len(scaler.columns)), scaler.columns, scaler.medians, scaler.means, scaler.stds))
    schema = "position int, feature string, median double, mean double, deviation double"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Read a scaler that `save_scaler` wrote."""
    rows = spark.read.parquet(path).orderBy("position").collect()
    return Scaler(*(tuple(r[c] for r in rows) for c in ("feature", "median", "mean", "deviation")))


def fit_scaler(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Scaler:
    """Medians, then mean and population deviation of the imputed values.

    Exact medians come from the bracketed distributed quantiles (no feature
    is ever gathered whole); the moments are one more aggregation.
    """
    columns = tuple(columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("series"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("p")).select("p.*")
    found = {r.series: r.value for r in exact_quantiles(stacked, [0.5]).collect()}
    medians = tuple(found.get(c) for c in columns)
    imputed = [F.coalesce(F.col(c).cast("double"), F.lit(m if m is not None else 0.0)) for c, m in zip(columns, medians)]
    mom = df.agg(
        *[F.avg(v).alias(f"a{i}") for i, v in enumerate(imputed)],
        *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(imputed)],
    ).first()
    return Scaler(
        columns, medians,
        tuple(float(mom[f"a{i}"] or 0.0) for i in range(len(columns))),
        tuple(float(mom[f"s{i}"] or 0.0) for i in range(len(columns))),
    )


def standardize(df: DataFrame, scaler: Scaler, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """``keep`` columns plus the standardised vector ``v``."""
    return df.select(*keep, scaler.vector().alias("v"))


# Distances ------------------------------------------------------------------

def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda acc, x: acc + x)


def distance(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def centroids(vectors: DataFrame, label: str, dims: int) -> DataFrame:
    """Mean vector ``c`` and size ``n`` per label (one row per cluster)."""
    return vectors.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(F.col("v")[i]) for i in range(dims)]).alias("c"),
    )


# Quality indices ------------------------------------------------------------

def distance_sums(x: np.ndarray, x_groups: np.ndarray, y: np.ndarray | None = None, y_groups: np.ndarray | None = None,
                  rows: int = 256, columns: int = 1024) -> list[np.ndarray]:
    """Summed distances from each vector of x to the members of every group of y, then from each of y to those of x.

    ``x_groups`` and ``y_groups`` hold a column per group, 1 for members.  Without ``y``, the distances are those within x.
    Each distance is computed once, in tiles that fit a processor's cache.
    """
    own = y is None
    y, y_groups = (x, x_groups) if own else (y, y_groups)
    # one product gives |x|^2 + |y|^2 - 2xy
    left = np.column_stack((-2.0 * x, (x * x).sum(1), np.ones(len(x))))
    right = np.column_stack((y, np.ones(len(y)), (y * y).sum(1)))
    forth, back = np.zeros((len(x), y_groups.shape[1])), np.zeros((len(y), x_groups.shape[1]))
    for a in range(0, len(x), rows):
        for b in range(0, len(y), columns):
            far = left[a:a + rows] @ right[b:b + columns].T
            np.sqrt(np.maximum(far, 0.0, out=far), out=far)
            if own:
                same = np.arange(max(a, b), min(a + far.shape[0], b + far.shape[1]))
                far[same - a, same - b] = 0.0
            else:
                back[b:b + columns] += far.T @ x_groups[a:a + rows]
            forth[a:a + rows] += far @ y_groups[b:b + columns]
    return [forth] if own else [forth, back]


def silhouettes(vectors: DataFrame, labels: Sequence[str], block_size: int = 65536) -> DataFrame:
    """Exact mean silhouettes, with Euclidean distances, of several segmentations of the same vectors.

    The population is cut into blocks of about ``block_size`` customers, smaller ones if that leaves fewer than
    eight.  Every pair of blocks meets once, in a group of its own, so no group holds more than
    two blocks, and each distance serves all segmentations.  The cost is quadratic in the population, as the exact index
    requires.  Returns one row: silhouettes and clusters (arrays, one value per label column), customers.
    """
    counted = [[(r[0], r[1]) for r in vectors.groupBy(F.col(c).cast("int")).count().collect()] for c in labels]
    n = sum(count for _, count in counted[0])
    sizes = [{name: count for name, count in found if name is not None} for found in counted]
    firsts = np.cumsum([0, *map(len, sizes)]).tolist()
    blocks = max(1, math.ceil(n / block_size), min(8, math.ceil(n / 1024)))

    def group(label: str, names: list[int], first: int) -> Column:
        """The number of a customer's cluster among those of all segmentations; -1 without a label."""
        place = F.array_position(F.array(*map(F.lit, names)).cast("array<int>"), F.col(label).cast("int"))
        return F.coalesce(place + first - 1, F.lit(-1)).cast("int")

    own = F.array(*[group(c, list(found), first) for c, found, first in zip(labels, sizes, firsts)])
    keyed = vectors.select(F.monotonically_increasing_id().alias("_id"), own.alias("_own"), "v").withColumn(
        "_block", F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int"))
    # Row ids must stay the same however often the table is read.
    keyed = keyed.checkpoint(eager=True)
    partner = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_partner")
    paired = keyed.select("*", partner).select(
        F.least("_block", "_partner").alias("_a"), F.greatest("_block", "_partner").alias("_b"), "_block", "_id", "_own", "v")

    def rows_of(ids: pa.ChunkedArray, numbers: np.ndarray, sums: np.ndarray) -> pa.Table:
        lists = [pa.ListArray.from_arrays(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1], pa.array(a.ravel())) for a in (numbers, sums)]
        return pa.table([ids, *lists], ["_id", "_own", "_sums"])

    def pair_sums(table: pa.Table) -> pa.Table:
        tiles = [table.filter(pc.equal(table["_block"], block)) for block in pc.unique(table["_block"])]
        if len(tiles) == 1 and table["_a"][0] != table["_b"][0]:  # the other block is empty
            return rows_of(pa.chunked_array([], pa.int64()), np.zeros((0, 1), np.int32), np.zeros((0, 1)))
        own = [tile["_own"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1) for tile in tiles]
        parts = []
        for tile, numbers in zip(tiles, own, strict=True):
            members = np.zeros((len(tile), firsts[-1] + 1))  # the last column takes those without a label
            np.put_along_axis(members, numbers, 1.0, axis=1)
            parts += [tile["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(tile), -1), members[:, :-1]]
        return pa.concat_tables([rows_of(tile["_id"], *found) for tile, *found in zip(tiles, own, distance_sums(*parts), strict=True)])

    sums = paired.groupBy("_a", "_b").applyInArrow(pair_sums, "_id long, _own array<int>, _sums array<double>")
    per = sums.groupBy("_id", "_own").agg(F.count(F.lit(1)).alias("_met"), *[F.sum(F.col("_sums")[i]).alias(f"_s{i}") for i in range(firsts[-1])])
    scores = []
    for at, (found, first) in enumerate(zip(sizes, firsts)):
        mine = F.col("_own")[at]
        clusters = [(F.col(f"_s{i}"), mine == i, count) for i, count in enumerate(found.values(), first)]
        a = F.coalesce(F.lit(None).cast("double"), *[F.when(is_own & F.lit(count > 1), total / max(count - 1, 1)) for total, is_own, count in clusters])
        b = F.array_min(F.array(F.lit(None).cast("double"), *[F.when(~is_own, total / count) for total, is_own, count in clusters]))
        # A cluster of one, or a single cluster, scores 0.
        alone = a.isNull() | b.isNull() | (F.greatest(a, b) == 0)
        scores.append(F.avg(F.when(alone, F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))))
    return per.agg(F.array(*scores).alias("silhouettes"), F.count(F.lit(1)).alias("customers")).withColumn(
        "clusters", F.array(*[F.lit(len(found)).cast("long") for found in sizes]))


def silhouette(vectors: DataFrame, label: str = "cluster", block_size: int = 65536) -> DataFrame:
    """Exact mean silhouette of one segmentation, as ``silhouettes`` computes it: silhouette, customers, clusters."""
    return silhouettes(vectors, [label], block_size).select(
        F.col("silhouettes")[0].alias("silhouette"), "customers", F.col("clusters")[0].alias("clusters"))


def davies_bouldin(vectors: DataFrame, label: str = "cluster", dims: int | None = None) -> DataFrame:
    """Davies-Bouldin index: mean over clusters of the worst (S_i + S_j) / d_ij."""
    dims = dims or len(vectors.select("v").first()["v"])
    cent = centroids(vectors, label, dims)
    spread = vectors.join(F.broadcast(cent.select(label, "c")), label).groupBy(label).agg(
        F.avg(distance(F.col("v"), F.col("c"))).alias("s")
    )
    info = cent.join(spread, label)
    i, j = info.alias("i"), info.alias("j")
    # Both sides hold one row per cluster (k rows).
    pairs = i.join(j, F.col(f"i.{label}") != F.col(f"j.{label}")).select(
        F.col(f"i.{label}").alias("ci"),
        F.try_divide(F.col("i.s") + F.col("j.s"), distance(F.col("i.c"), F.col("j.c"))).alias("r"),
    )
    worst = pairs.groupBy("ci").agg(F.max("r").alias("r"))
    k = cent.agg(F.count(F.lit(1)).alias("clusters"))
    db = worst.agg(F.avg("r").alias("davies_bouldin"))
    return with_one_row(db, k).select(
        F.when(F.col("clusters") >= 2, F.col("davies_bouldin")).alias("davies_bouldin"), "clusters"
    )


def calinski_harabasz(vectors: DataFrame, label: str = "cluster", dims: int | None = None) -> DataFrame:
    """Calinski-Harabasz index (B / (k - 1)) / (W / (n - k))."""
    dims = dims or len(vectors.select("v").first()["v"])
    cent = centroids(vectors, label, dims)
    overall = vectors.agg(
        F.count(F.lit(1)).alias("customers"),
        F.array(*[F.avg(F.col("v")[i]) for i in range(dims)]).alias("g"),
    )
    within = vectors.join(F.broadcast(cent.select(label, "c")), label).agg(
        F.sum(squared_distance(F.col("v"), F.col("c"))).alias("w")
    )
    between = with_one_row(cent, overall).agg(
        F.sum(F.col("n") * squared_distance(F.col("c"), F.col("g"))).alias("b"),
        F.count(F.lit(1)).alias("clusters"),
        F.first("customers").alias("customers"),
    )
    joined = with_one_row(between, within)
    k, n = F.col("clusters"), F.col("customers")
    ch = F.when((k >= 2) & (F.col("w") > 0) & (n > k),
                (F.col("b") / (k - 1)) / (F.col("w") / (n - k)))
    return joined.select(ch.alias("calinski_harabasz"), F.col("customers").cast("long"), F.col("clusters").cast("long"))


def distinctive_feature_counts(profile: DataFrame, names: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per cluster, features whose |z| is strictly above ``threshold`` (NULL z ignored)."""
    counted = profile.groupBy("cluster_name").agg(
        F.count_if(F.abs("z_score") > threshold).alias("distinctive"),
        F.count(F.lit(1)).alias("features"),
    )
    return names.select("cluster", "cluster_name").distinct().join(counted, "cluster_name").select(
        "cluster", "cluster_name", "distinctive", "features"
    ).orderBy("cluster")


# Models -----------------------------------------------------------------------

def fit_kmeans(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 100, per_partition: int = 50_000) -> KMeansModel:
    """Fit K-Means; the same customers give the same model however they were stored.

    The seeded start depends on which rows share a partition and in what order, so
    customers are dealt by id into partitions of about ``per_partition`` and sorted there.
    """
    partitions = max(8, math.ceil(vectors.count() / per_partition))
    dealt = vectors.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    data = dealt.select(array_to_vector("v").alias("features"))
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-6, featuresCol="features").fit(data)


def assign(model: KMeansModel, vectors: DataFrame, keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    data = vectors.select(*keep, "v", array_to_vector("v").alias("features"))
    return model.transform(data).select(*keep, "v", F.col("prediction").cast("int").alias("cluster"))


@dataclass(frozen=True)
class SegmentModel:
    """All that assigning a customer to a segment needs: scaler, centres in its units, one name per centre."""

    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]
    names: tuple[str, ...] = ()

    def assign(self, features: DataFrame) -> DataFrame:
        """customer_id, cluster, cluster_name, distance and next_distance for every feature row.

        The cluster is the nearest centre by Euclidean distance, ties to the smaller number.  Nothing is learned
        here, so a row never depends on the others.
        """
        vectors = standardize(features, self.scaler)
        away = F.array_sort(F.array(*[
            F.struct(distance(F.col("v"), F.array(*map(F.lit, centre))).alias("distance"), F.lit(i).alias("cluster"))
            for i, centre in enumerate(self.centres)]))
        names = F.array(*[F.lit(name) for name in self.names or map(str, range(len(self.centres)))])
        ranked = vectors.select("customer_id", away.alias("near"))
        nearest = F.col("near")[0]
        return ranked.select(
            "customer_id", nearest["cluster"].alias("cluster"), names[nearest["cluster"]].alias("cluster_name"),
            nearest["distance"].alias("distance"), F.col("near")[1]["distance"].alias("next_distance"))

    def centres_in_units_of(self, scaler: Scaler) -> np.ndarray:
        """The centres, one per row, in the standardised units of another model."""
        values = np.array(self.centres) * np.array(self.scaler.stds) + np.array(self.scaler.means)
        spread = np.array(scaler.stds)
        return np.where(spread > 0, (values - np.array(scaler.means)) / np.where(spread > 0, spread, 1.0), 0.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables below ``path``."""
        save_scaler(spark, self.scaler, f"{path}/scaler")
        rows = [(i, name, list(centre)) for i, (name, centre) in enumerate(zip(self.names, self.centres, strict=True))]
        spark.createDataFrame(rows, "cluster int, cluster_name string, centre array<double>").coalesce(1).write.parquet(f"{path}/centres")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentModel:
        """Read a model that ``save`` wrote."""
        rows = spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()
        return cls(load_scaler(spark, f"{path}/scaler"), tuple(tuple(r.centre) for r in rows), tuple(r.cluster_name for r in rows))


def match_centres(earlier: np.ndarray, later: np.ndarray) -> tuple[int, ...]:
    """For each later centre the earlier one it continues: one to one, at the smallest summed distance."""
    far = np.linalg.norm(later[:, None, :] - earlier[None, :, :], axis=2)
    return min(itertools.permutations(range(len(earlier))), key=lambda order: sum(far[i, j] for i, j in enumerate(order)))


def persona_names(profile: DataFrame, labels: Sequence[int] | None = None) -> dict[str, str]:
    """Map cluster names of a profile to persona names, one persona per cluster.

    Scores each (cluster, persona) pair from the signature features' z-scores
    and picks the assignment with the best total (an exhaustive search over a
    k x 4 table).  Clusters beyond the four personas keep generic names.
    """
    rows = profile.select("cluster_name", "feature", "z_score").collect()
    z: dict[str, dict[str, float]] = {}
    for r in rows:
        z.setdefault(r.cluster_name, {})[r.feature] = r.z_score or 0.0
    clusters = sorted(z)
    score = {
        (c, p): sum(w * z[c].get(f, 0.0) for f, w in sig)
        for c in clusters for p, sig in PERSONAS
    }
    personas = [p for p, _ in PERSONAS]
    best, best_total = {}, -math.inf
    m = min(len(clusters), len(personas))
    for chosen in itertools.permutations(personas, m):
        for subset in itertools.combinations(clusters, m):
            total = sum(score[(c, p)] for c, p in zip(subset, chosen))
            if total > best_total:
                best_total, best = total, dict(zip(subset, chosen))
    extra = [c for c in clusters if c not in best]
    for i, c in enumerate(extra):
        best[c] = f"Segment {c}"
    return best


def name_segments(segmented: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per cluster: its given name, the persona it is given, and the fit score."""
    profile = segment_profiles(segmented, columns)
    names = persona_names(profile)
    spark = segmented.sparkSession
    mapping = spark.createDataFrame(list(names.items()), "cluster_name string, persona string")
    z = profile.groupBy("cluster_name").pivot("feature").agg(F.first("z_score"))
    score_cols = []
    for persona, sig in PERSONAS:
        expr = sum((F.lit(w) * F.coalesce(F.col(f"`{f}`"), F.lit(0.0)) for f, w in sig), F.lit(0.0))
        score_cols.append(F.when(F.col("persona") == persona, expr))
    ids = segmented.select("cluster", "cluster_name").distinct()
    return (
        ids.join(mapping, "cluster_name").join(z, "cluster_name")
        .select("cluster", "cluster_name", "persona", F.round(F.coalesce(*score_cols), 4).alias("fit_score"))
        .orderBy("cluster")
    )


def gmm_confidence(vectors: DataFrame, k: int = 4, threshold: float = 0.9, seed: int = 42,
                   components: int = 10) -> DataFrame:
    """Share of customers whose largest Gaussian-mixture posterior exceeds ``threshold``.

    The vectors are first reduced by PCA, because the category shares sum to
    one and leave the covariance singular.
    """
    data = vectors.select(array_to_vector("v").alias("features"))
    dims = len(vectors.select("v").first()["v"])
    pca = PCA(k=min(components, dims), inputCol="features", outputCol="pcs").fit(data)
    reduced = pca.transform(data).select(F.col("pcs").alias("features"))
    gmm = GaussianMixture(k=k, seed=seed, maxIter=200, tol=1e-4, featuresCol="features").fit(reduced)
    post = gmm.transform(reduced).select(F.array_max(vector_to_array("probability")).alias("p"))
    agg = post.agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("p") > threshold).alias("confident"))
    return agg.select("customers", "confident",
                      F.try_divide(F.col("confident").cast("double"), F.col("customers").cast("double")).alias("confident_share"))


def density_sweep(vectors: DataFrame, settings: Sequence[tuple[float, int]] = ((0.25, 5), (0.5, 5), (0.5, 10), (1.0, 10)),
                  seed: int = 42) -> DataFrame:
    """Do separate dense groups exist?  Grid density clustering on two PCA components.

    For each (cell size in standard deviations, minimum points per cell):
    cells with at least the minimum are dense, and dense cells that touch
    (8-neighbourhood) form a group.  All settings are grouped together, in a number of
    rounds that grows with the logarithm of the largest group.
    Reports groups, the largest group's share and the noise share.
    """
    data = vectors.select(array_to_vector("v").alias("features"))
    pca = PCA(k=2, inputCol="features", outputCol="pcs").fit(data)
    pts = pca.transform(data).select(vector_to_array("pcs").alias("p")).select(
        F.col("p")[0].alias("x"), F.col("p")[1].alias("y")
    )
    return dense_groups(pts, settings)


def dense_groups(points: DataFrame, settings: Sequence[tuple[float, int]]) -> DataFrame:
    """One row per setting of ``density_sweep`` for points (x, y)."""
    spark = points.sparkSession
    sd = points.agg(F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"), F.count(F.lit(1)).alias("n")).first()
    sx, sy, n = sd["sx"] or 1.0, sd["sy"] or 1.0, sd["n"]
    half, width = 1 << 27, 1 << 28  # a cell's number holds its setting, column and row

    def number(setting: Column, cx: Column, cy: Column) -> Column:
        return (setting * width + cx + half) * width + cy + half

    grids = F.explode(F.array(*[
        F.struct(F.lit(i).cast("long").alias("setting"), F.floor(F.col("x") / (size * sx)).alias("cx"), F.floor(F.col("y") / (size * sy)).alias("cy"))
        for i, (size, _) in enumerate(settings)]))
    least = F.array(*[F.lit(min_points) for _, min_points in settings])
    cells = points.select(grids.alias("cell")).groupBy("cell.setting", "cell.cx", "cell.cy").agg(F.count(F.lit(1)).alias("pts"))
    dense = write_and_reload(
        cells.where(F.col("pts") >= least[F.col("setting").cast("int")]).select("*", number(*map(F.col, ("setting", "cx", "cy"))).alias("node")),
        "dense-cells")
    ahead = F.explode(F.array(*[number(F.col("setting"), F.col("cx") + dx, F.col("cy") + dy) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))]))
    links = dense.select(F.col("node").alias("a"), ahead.alias("b")).join(dense.select(F.col("node").alias("b")), "b").select("a", "b")
    grouped = dense.join(smallest_reachable(links), "node", "left").groupBy("setting", F.coalesce("root", "node").alias("root")).agg(F.sum("pts").alias("pts"))
    found = {row["setting"]: row for row in grouped.groupBy("setting").agg(
        F.count(F.lit(1)).alias("groups"), F.max("pts").alias("largest"), F.sum("pts").alias("clustered")).collect()}
    rows = []
    for i, (size, min_points) in enumerate(settings):
        groups, largest, clustered = (found[i][name] for name in ("groups", "largest", "clustered")) if i in found else (0, 0, 0)
        rows.append((float(size), int(min_points), groups, largest / n if n else None, (n - clustered) / n if n else None, n))
    return spark.createDataFrame(
        rows, "cell_size_sd double, min_points int, groups int, largest_share double, noise_share double, customers long"
    )
