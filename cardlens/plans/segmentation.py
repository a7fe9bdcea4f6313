"""Segmentation jobs: fit, assign, name and evaluate customer segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS
from cardlens.functions.columns import exact_sum, safe_ratio
from cardlens.operators import clean, clustering, segments
from cardlens.operators.features import FEATURE_COLUMNS
from cardlens.operators.segments import segment_profiles
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import new_folder, publish, write_and_reload

SEED = 42


def _layers(spark: SparkSession, root: str) -> Layers:
    return Layers(spark, root, DEFAULT_SETTINGS)


def scale_population(
    features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> tuple[DataFrame, DataFrame, clustering.Scaler]:
    """The clustering population of a feature table, its standardised vectors and their scaler.

    Both tables are reused by every fit of a sweep, so they are written once as
    Parquet below the checkpoint folder instead of being recomputed from the fact table.
    """
    population = write_and_reload(clustering.select_population(features), "population")
    scaler = clustering.fit_scaler(population, columns)
    vectors = write_and_reload(clustering.standardize(population, scaler), "vectors")
    return population, vectors, scaler


def scaled_population(
    layers: Layers, columns: Sequence[str] = FEATURE_COLUMNS
) -> tuple[DataFrame, DataFrame, clustering.Scaler]:
    """Population, vectors and scaler of the layers' feature table."""
    return scale_population(write_and_reload(layers.customer_features, "features"), columns)


def population_vectors(layers: Layers, columns: Sequence[str] = FEATURE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The clustering population and its standardised vectors."""
    return scaled_population(layers, columns)[:2]


def labelled_vectors(layers: Layers, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Vectors of segment members that have feature rows, with the given cluster labels."""
    members = layers.segment_members.select("customer_id", "cluster")
    feats = write_and_reload(layers.customer_features.join(members, "customer_id", "inner"), "labelled")
    scaler = clustering.fit_scaler(feats, columns)
    return write_and_reload(clustering.standardize(feats, scaler, keep=("customer_id", "cluster")), "vectors")


def select_cluster_population(spark: SparkSession, root: str) -> DataFrame:
    """Individuals to cluster, extreme spenders and heavy users removed."""
    feats = _layers(spark, root).customer_features
    return clustering.select_population(feats).select("customer_id", "transaction_count", "total_spend")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """The population's 55 features with NULLs imputed by medians, standardised."""
    layers = _layers(spark, root)
    _, vectors = population_vectors(layers)
    return vectors.select("customer_id", *[F.col("v")[i].alias(c) for i, c in enumerate(FEATURE_COLUMNS)])


def fit_segments(features: DataFrame, k: int = 4) -> tuple[DataFrame, clustering.SegmentModel]:
    """The clustering population of a written feature table, and its fitted K-Means segments with persona names."""
    population, vectors, scaler = scale_population(features)
    centres = tuple(tuple(map(float, c)) for c in clustering.fit_kmeans(vectors, k, SEED).clusterCenters())
    unnamed = clustering.SegmentModel(scaler, centres)
    labelled = population.join(unnamed.assign(population).select("customer_id", "cluster_name"), "customer_id")
    names = clustering.persona_names(segment_profiles(labelled))
    return population, replace(unnamed, names=tuple(names.get(str(i), f"Segment {i}") for i in range(len(centres))))


def publish_segments(features: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Fit the segments, write the model to ``out/model`` and the table to ``out/gold_segments``.

    Returns the fitted population and the written table.
    """
    spark = features.sparkSession
    population, model = fit_segments(features)
    model.save(spark, f"{out}/model")
    model.assign(population).select("customer_id", "cluster", "cluster_name").write.parquet(f"{out}/gold_segments")
    return population, spark.read.parquet(f"{out}/gold_segments")


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """K-Means (k = 4) segments of the population with persona names.

    Writes the whole model and the gold segment table below the checkpoint folder and returns the written table.
    """
    features = write_and_reload(_layers(spark, root).customer_features, "features")
    return publish_segments(features, new_folder(spark, "segments"))[1]


def score_customers(spark: SparkSession, root: str) -> DataFrame:
    """Individuals of the later period in the segments fitted on the earlier one.

    Only the saved model is used, so scoring learns nothing; outliers are scored too.  Writes the scored table.
    """
    layers = _layers(spark, root)
    out = new_folder(spark, "segments")
    publish_segments(write_and_reload(layers.customer_features, "features"), out)
    model = clustering.SegmentModel.load(spark, f"{out}/model")
    return publish(model.assign(layers.later_features.where("individual = 'Y'")), "scored-segments")


def report_fitted_segments(spark: SparkSession, root: str) -> DataFrame:
    """Size, spend, home and recurring share of each fitted segment.

    The segments are fitted and written first, and every report reads the written table: next to the returned scorecard
    these are profiles, category shares, home and recurring spend, and top merchants and cities.
    """
    layers = _layers(spark, root)
    out = new_folder(spark, "fitted-reports")
    population, table = publish_segments(write_and_reload(layers.customer_features, "features"), out)
    segmented = segments.segmented_features(population, table)
    scoped = write_and_reload(clean.scope_transactions(layers.silver_transactions, table, layers.settings), "fitted-scope")
    reports = {
        "profiles": segment_profiles(segmented), "categories": segments.segment_categories(segmented),
        "geo": segments.segment_geo(scoped, layers.settings), "recurring": segments.segment_recurring(scoped, layers.settings),
        "home_merchants": segments.segment_home_merchants(scoped, 10), "home_cities": segments.segment_home_cities(scoped, 10),
        "away_merchants": segments.segment_away_merchants(scoped, 10), "away_cities": segments.segment_away_cities(scoped, 10),
    }
    for name, report in reports.items():
        report.write.parquet(f"{out}/{name}")
    geo, recurring = (spark.read.parquet(f"{out}/{name}") for name in ("geo", "recurring"))
    scorecard = segments.segment_scorecard(segmented, geo, recurring, layers.settings)
    totals = segmented.groupBy("cluster", "cluster_name").agg(
        exact_sum("total_spend", layers.settings.money_scale).alias("total_spend"), F.sum("transaction_count").alias("transaction_count"))
    card = totals.join(scorecard.drop("total_spend"), "cluster_name").select(
        "cluster", "cluster_name", "customers", "pct", "total_spend", "transaction_count", "home_pct", "recurring_pct")
    card.write.parquet(f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")


def segment_moves(earlier: DataFrame, later: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers who changed segment between two feature tables: the counted matrix, and each customer's segments.

    Segments are fitted on each period by itself.  The later ones take the numbers of the earlier ones they lie
    nearest to, one to one.  All individuals are assigned, outliers too; 'absent' stands for no features in a period.
    """
    old, new = fit_segments(earlier)[1], fit_segments(later)[1]
    continued = clustering.match_centres(np.array(old.centres), new.centres_in_units_of(old.scaler))
    before = old.assign(earlier.where("individual = 'Y'")).select("customer_id", F.col("cluster").cast("string").alias("old_segment"))
    numbers = F.array(*[F.lit(str(i)) for i in continued])
    after = new.assign(later.where("individual = 'Y'")).select("customer_id", numbers[F.col("cluster")].alias("new_segment"))
    customers = write_and_reload(before.join(after, "customer_id", "full").na.fill("absent", ["old_segment", "new_segment"]), "segment-moves")
    places = [*map(str, range(len(old.centres))), "absent"]
    pairs = [(a, b) for a in places for b in places if (a, b) != ("absent", "absent")]
    counted = customers.groupBy("old_segment", "new_segment").agg(F.count(F.lit(1)).alias("customers"))
    matrix = earlier.sparkSession.createDataFrame(pairs, "old_segment string, new_segment string").join(
        F.broadcast(counted), ["old_segment", "new_segment"], "left").na.fill(0, ["customers"])
    everyone = F.sum("customers").over(Window.partitionBy("old_segment"))
    share = F.coalesce(safe_ratio(F.col("customers"), everyone), F.lit(0.0))
    return matrix.withColumn("share", share).orderBy("old_segment", "new_segment"), customers


def segment_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between segments when these are refitted on the later period; writes each customer's segments."""
    layers = _layers(spark, root)
    matrix, _ = segment_moves(write_and_reload(layers.customer_features, "features"), write_and_reload(layers.later_features, "later-features"))
    return matrix


def silhouette_score(spark: SparkSession, root: str) -> DataFrame:
    """Exact Euclidean silhouette of the given segmentation."""
    return clustering.silhouette(labelled_vectors(_layers(spark, root)), "cluster")


def davies_bouldin_index(spark: SparkSession, root: str) -> DataFrame:
    return clustering.davies_bouldin(labelled_vectors(_layers(spark, root)), "cluster", len(FEATURE_COLUMNS))


def calinski_harabasz_index(spark: SparkSession, root: str) -> DataFrame:
    return clustering.calinski_harabasz(labelled_vectors(_layers(spark, root)), "cluster", len(FEATURE_COLUMNS))


def distinctive_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per given segment, features more than 0.3 SD from the population mean."""
    layers = _layers(spark, root)
    return clustering.distinctive_feature_counts(segment_profiles(layers.segmented), layers.segment_members, 0.3)


def cluster_quality(population: DataFrame, vectors: DataFrame, ks: Sequence[int], columns: Sequence[str]) -> list[dict]:
    """Quality of one K-Means fit per number of clusters.

    Comparing every two customers costs far more than the rest, so all fits share one pass over their distances.
    """
    labels = [f"cluster_{k}" for k in ks]
    assigned = vectors
    for i, k in enumerate(ks):
        fitted = clustering.assign(clustering.fit_kmeans(vectors, k, SEED), assigned, keep=("customer_id", *labels[:i]))
        assigned = fitted.withColumnRenamed("cluster", labels[i])
    assigned = write_and_reload(assigned, "assigned")
    silhouettes = clustering.silhouettes(assigned, labels).first()["silhouettes"]
    found = []
    for label, silhouette in zip(labels, silhouettes):
        own = assigned.select("customer_id", "v", F.col(label).alias("cluster"))
        db = clustering.davies_bouldin(own, "cluster", len(columns)).first()
        ch = clustering.calinski_harabasz(own, "cluster", len(columns)).first()
        labelled = population.join(own.select("customer_id", "cluster"), "customer_id").withColumn(
            "cluster_name", F.col("cluster").cast("string")
        )
        counts = clustering.distinctive_feature_counts(segment_profiles(labelled, columns), labelled, 0.3)
        found.append({"silhouette": silhouette, "davies_bouldin": db["davies_bouldin"],
                      "calinski_harabasz": ch["calinski_harabasz"], "min_distinctive": counts.agg(F.min("distinctive")).first()[0]})
    return found


def select_k(spark: SparkSession, root: str, ks: Sequence[int] = range(2, 9)) -> DataFrame:
    """Quality of K-Means fits for k = 2..8 and whether every cluster has nine
    or more distinctive features."""
    layers = _layers(spark, root)
    population, vectors = population_vectors(layers)
    rows = []
    for k, r in zip(ks, cluster_quality(population, vectors, ks, FEATURE_COLUMNS)):
        rows.append((int(k), r["silhouette"], r["davies_bouldin"], r["calinski_harabasz"],
                     r["min_distinctive"], (r["min_distinctive"] or 0) >= 9))
    return spark.createDataFrame(
        rows, "k int, silhouette double, davies_bouldin double, calinski_harabasz double, "
              "min_distinctive bigint, qualifies boolean"
    )


def compare_feature_sets(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Clustering quality on all 55 features against the 41- and 33-feature sets."""
    features = write_and_reload(_layers(spark, root).customer_features, "features")
    rows = []
    for name, columns in clustering.FEATURE_SETS.items():
        population, vectors, _ = scale_population(features, columns)
        r = cluster_quality(population, vectors, [k], columns)[0]
        rows.append((name, len(columns), k, r["silhouette"], r["davies_bouldin"], r["calinski_harabasz"],
                     r["min_distinctive"]))
    return spark.createDataFrame(
        rows, "feature_set string, features int, k int, silhouette double, davies_bouldin double, "
              "calinski_harabasz double, min_distinctive bigint"
    )


def gmm_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Share of the population a 4-component Gaussian mixture assigns with over 90% confidence."""
    _, vectors = population_vectors(_layers(spark, root))
    return clustering.gmm_confidence(vectors, 4, 0.9, SEED)


def density_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Grid density clustering sweep: groups, largest share and noise share per setting."""
    _, vectors = population_vectors(_layers(spark, root))
    return clustering.density_sweep(vectors, seed=SEED)


def name_segments(spark: SparkSession, root: str) -> DataFrame:
    """Persona name for each given segment from its feature profile."""
    return clustering.name_segments(_layers(spark, root).segmented)
