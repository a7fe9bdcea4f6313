"""Named jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet
tables and returns the job's result as a lazy DataFrame.  Jobs that must
write tables write them below the session's checkpoint folder (see
``cardlens.plans.workspace``).
"""

from __future__ import annotations

import hashlib
import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.config import DEFAULT_SETTINGS
from cardlens.operators import (
    approx, clean, codes, cohorts, deliveries, disclosure, distributions, drift, features, geography, merchants, profiling,
    pseudonyms, quality, reports, segments, silence, transactions,
)
from cardlens.plans import extracts, rebuild, sampling
from cardlens.plans.layers import Layers
from cardlens.plans.workspace import checkpoint_root, new_folder, publish, write_and_reload
from cardlens.sources.schemas import TRANSACTION_FIELDS
from cardlens.sources import export_text


log = logging.getLogger(__name__)


def _layers(spark: SparkSession, root: str) -> Layers:
    return Layers(spark, root, DEFAULT_SETTINGS)


# Cleaning -----------------------------------------------------------------

def build_silver_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed silver transactions (positive amounts, padded codes, lenient dates).

    Writes the silver table partitioned by transaction date and logs the
    bronze and silver row counts and the rows removed.
    """
    layers = _layers(spark, root)
    table = publish(layers.silver_transactions, "silver-transactions", "txn_date")
    bronze, silver = layers.bronze_transactions.count(), table.count()
    log.info("silver transactions: %d bronze rows, %d silver rows, %d removed", bronze, silver, bronze - silver)
    return table


def build_silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per unambiguous customer id; writes the silver table and logs
    how many rows were removed for missing or repeated ids."""
    layers = _layers(spark, root)
    table = publish(layers.silver_customers, "silver-customers")
    counts = layers.bronze_customers.agg(
        F.count_if(F.col("customer_id").isNull() | (F.col("customer_id") == "")).alias("missing"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    kept = table.count()
    log.info("silver customers: %d kept, %d without id, %d with a repeated id",
             kept, counts["missing"], counts["rows"] - counts["missing"] - kept)
    return table


def clean_code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Padded codes, typed counts, 'Unknown' for missing labels; writes the silver dictionary."""
    return publish(_layers(spark, root).code_dictionary, "silver-mcc-mapping")


def scope_report_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of segmented customers inside the report window, with segment."""
    return _layers(spark, root).scoped


def split_locations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct location texts split into city and state."""
    return clean.split_locations(_layers(spark, root).silver_transactions).orderBy("city_state")


def missing_location_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a NULL, empty or 'NA' location."""
    return clean.missing_location_rows(_layers(spark, root).silver_transactions)


def deduplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per real transaction with its delivery history.

    Writes the table, the rows and spend removed, and the numbers that different transactions share.
    """
    layers = _layers(spark, root)
    table = publish(deliveries.deduplicate(layers.silver_transactions), "unique-transactions")
    removed = publish(deliveries.removed_repeats(table, layers.settings), "removed-repeats").first()
    shared = publish(deliveries.shared_numbers(table, layers.settings), "shared-transaction-numbers").count()
    log.info("transactions: %d rows with a spend of %.2f were repeats; %d numbers belong to several transactions",
             removed["rows_removed"], removed["spend_removed"], shared)
    return table


def merchant_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Canonical name of every merchant text; also writes the totals per canonical name."""
    layers = _layers(spark, root)
    publish(merchants.merchant_totals(layers.silver_transactions, layers.settings), "merchant-totals")
    return publish(merchants.merchant_names(layers.silver_transactions, layers.settings), "merchant-names")


def promote_local_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants that trade only in the home state, and the segment to promote each to."""
    layers = _layers(spark, root)
    return merchants.local_merchants(layers.scoped, layers.settings)


# Code dictionary -----------------------------------------------------------

def code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows per stripped code text, most frequent first."""
    return codes.code_frequency(_layers(spark, root).bronze_transactions)


def normalize_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary labels with dashes, curly quotes and no-break spaces normalised."""
    dictionary = _layers(spark, root).bronze_codes.select("mcc", "label")
    return codes.normalize_code_labels(dictionary)


def extract_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Code labels mined from the extracted code sheet; first occurrence wins."""
    tables = _layers(spark, root).tables
    return codes.extract_code_labels(tables.code_page_text(), tables.code_page_rows()).orderBy("mcc")


def build_code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Codes counted in bronze, labelled from the code sheet, overrides applied."""
    layers = _layers(spark, root)
    tables = layers.tables
    frequency = codes.code_frequency(layers.bronze_transactions)
    mined = codes.extract_code_labels(tables.code_page_text(), tables.code_page_rows())
    labeled = publish(codes.label_codes(frequency, mined, tables.label_overrides(), layers.settings),
                      "bronze-mcc-mapping")
    coverage = labeled.agg(F.count("label").alias("matched"), F.count_if(F.col("label").isNull()).alias("unmatched"))
    row = coverage.first()
    log.info("code dictionary: %d codes labelled, %d unlabelled", row["matched"], row["unmatched"])
    return labeled.orderBy(F.col("txn_count").desc(), "mcc")


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Matched and unmatched counts of the labelled dictionary, unlabelled codes listed."""
    return codes.label_coverage(build_code_dictionary(spark, root))


def build_category_mart(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary code with its spending category (default 'Other'); writes the gold table."""
    return publish(_layers(spark, root).category_mart, "gold-mcc-categories").orderBy("mcc")


# Features ------------------------------------------------------------------

def build_customer_features(spark: SparkSession, root: str) -> DataFrame:
    """The gold 55-feature profile per known, active customer; writes the gold table."""
    return publish(_layers(spark, root).customer_features, "gold-customer-features")


def customer_spend_features(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.spend_features(layers.silver_transactions, layers.silver_customers, layers.settings)


def customer_category_shares(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.category_shares(layers.silver_transactions, layers.category_mart, layers.settings)


def customer_temporal_features(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.temporal_features(layers.silver_transactions, layers.settings)


def customer_merchant_features(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.customer_merchant_features(layers.silver_transactions, layers.settings)


def customer_demographic_features(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.demographic_features(layers.silver_customers, layers.silver_transactions, layers.settings)


def customer_trend_features(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return features.trend_features(layers.silver_transactions, layers.settings)


# Spending reports ------------------------------------------------------------

def category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Where the money goes: spend per category over the report scope."""
    layers = _layers(spark, root)
    return reports.category_spend(layers.scoped, layers.category_mart, layers.settings)


def daily_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_pattern(_layers(spark, root).scoped)


def hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_pattern(_layers(spark, root).scoped)


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(_layers(spark, root).scoped)


def top_merchants(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_merchants(_layers(spark, root).scoped, 20)


def top_locations(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_locations(_layers(spark, root).scoped, 30)


def headline_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_totals(reports.monthly_trend(_layers(spark, root).scoped))


def segmented_demographics(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return reports.segmented_demographics(
        layers.customer_features, layers.segment_members, layers.silver_customers
    )


def gender_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.gender_mix(segmented_demographics(spark, root))


# Segment reports -------------------------------------------------------------

def segmented_features(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).segmented


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_profiles(_layers(spark, root).segmented)


def top_distinctive_features(spark: SparkSession, root: str) -> DataFrame:
    return segments.top_distinctive_features(segment_profiles(spark, root), 15)


def segment_categories(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_categories(_layers(spark, root).segmented)


def segment_geo(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_geo(_layers(spark, root).scoped)


def segment_recurring(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_recurring(_layers(spark, root).scoped)


def segment_home_merchants(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_home_merchants(_layers(spark, root).scoped, 10)


def segment_home_cities(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_home_cities(_layers(spark, root).scoped, 10)


def segment_away_merchants(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_away_merchants(_layers(spark, root).scoped, 10)


def segment_away_cities(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_away_cities(_layers(spark, root).scoped, 10)


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_sizes(_layers(spark, root).segmented)


def segment_mix_shares(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return segments.segment_mix_shares(segments.segment_geo(layers.scoped), segments.segment_recurring(layers.scoped))


def segment_scorecard(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return segments.segment_scorecard(
        layers.segmented, segments.segment_geo(layers.scoped), segments.segment_recurring(layers.scoped)
    )


def revenue_at_risk(spark: SparkSession, root: str) -> DataFrame:
    return segments.revenue_at_risk(segment_scorecard(spark, root))


# Ingest ----------------------------------------------------------------------

def ingest_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw export lines repaired into 14-field bronze rows (accepted lines only).

    Writes the bronze table, keeps rejected lines with their ids as a side
    table, and writes and logs the parse report.
    """
    lines = _layers(spark, root).tables.export_lines()
    out = new_folder(spark, "ingest")
    classified = write_and_reload(export_text.repair_export_lines(lines), "ingest-lines")
    accepted = classified.where(F.col("status") == "accepted").select("line_id", *TRANSACTION_FIELDS)
    classified.where(F.col("status") == "rejected").select("line_id", F.col("stripped").alias("line")).write.mode(
        "overwrite").parquet(f"{out}/rejected")
    report = export_text.summarize_repair(classified)
    report.write.mode("overwrite").parquet(f"{out}/parse_report")
    row = spark.read.parquet(f"{out}/parse_report").first()
    log.info("ingest: %d lines parsed, %d failed (%.4f%%)", row["parsed"], row["failed"], row["failure_pct"])
    accepted.write.mode("overwrite").parquet(f"{out}/bronze_transactions")
    return spark.read.parquet(f"{out}/bronze_transactions")


def parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected line counts and the first rejected lines."""
    return export_text.parse_report(_layers(spark, root).tables.export_lines())


# Customer profiling ----------------------------------------------------------

def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    return profiling.customer_overview(_layers(spark, root).silver_customers)


def customer_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.value_counts(_layers(spark, root).silver_customers, ["individual", "gender", "primary_flag"])


def customer_type_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return profiling.cross_counts(_layers(spark, root).silver_customers, "individual", "gender")


def customer_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_summary(_layers(spark, root).silver_customers, ["age", "tenure_years"], 1)


def extreme_age_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiling.extreme_age_rollup(_layers(spark, root).silver_customers, 100)


def tenure_months(spark: SparkSession, root: str) -> DataFrame:
    return profiling.tenure_months(_layers(spark, root).silver_customers)


def flag_penetration(spark: SparkSession, root: str) -> DataFrame:
    return profiling.flag_penetration(_layers(spark, root).silver_customers)


def holdings_by_type(spark: SparkSession, root: str) -> DataFrame:
    return profiling.holdings_by_type(_layers(spark, root).silver_customers)


def account_count_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.account_count_stats(_layers(spark, root).silver_customers)


def holdings_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return profiling.holdings_per_customer(_layers(spark, root).silver_customers)


# Transaction profiling -------------------------------------------------------

def transaction_overview(spark: SparkSession, root: str) -> DataFrame:
    return transactions.transaction_overview(_layers(spark, root).silver_transactions)


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    return transactions.amount_summary(_layers(spark, root).silver_transactions)


def amount_buckets(spark: SparkSession, root: str) -> DataFrame:
    return transactions.amount_buckets(_layers(spark, root).silver_transactions)


def weekday_counts(spark: SparkSession, root: str) -> DataFrame:
    return transactions.weekday_counts(_layers(spark, root).silver_transactions)


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return transactions.hourly_volume(_layers(spark, root).silver_transactions)


def transaction_mix(spark: SparkSession, root: str) -> DataFrame:
    return transactions.transaction_mix(_layers(spark, root).silver_transactions)


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return transactions.customer_activity(_layers(spark, root).silver_transactions)


def activity_buckets(spark: SparkSession, root: str) -> DataFrame:
    return transactions.activity_buckets(_layers(spark, root).silver_transactions)


def daily_timeline(spark: SparkSession, root: str) -> DataFrame:
    return transactions.daily_timeline(_layers(spark, root).silver_transactions, None)


def top_codes(spark: SparkSession, root: str) -> DataFrame:
    return transactions.top_codes(_layers(spark, root).silver_transactions, 15)


def category_volume(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return transactions.category_volume(layers.silver_transactions, layers.category_mart, layers.settings)


def weekend_split(spark: SparkSession, root: str) -> DataFrame:
    return transactions.weekend_split(_layers(spark, root).silver_transactions)


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return transactions.monthly_volume(_layers(spark, root).silver_transactions)


def _series(layers: Layers, box: bool) -> DataFrame:
    """The profiled series: customer age and tenure, amounts and per-customer activity."""
    cust = layers.silver_customers
    activity = transactions.customer_activity(layers.silver_transactions, layers.settings, rounded=False)
    age = cust.where(F.col("age").isNotNull() & (F.col("age") != 0))
    if box:
        return distributions.stack_series(
            ("age", age, "age"),
            ("tenure_years", cust.where(F.col("tenure_years").isNotNull()), "tenure_years"),
            ("txn_count", activity, "txn_count"),
            ("avg_amount", activity, "avg_amount"),
        )
    return distributions.stack_series(
        ("age", age, "age"),
        ("tenure_years", cust.where(F.col("tenure_years").isNotNull() & (F.col("tenure_years") != 0)), "tenure_years"),
        ("amount_under_500", layers.silver_transactions.where(F.col("amount") < 500), "amount"),
        ("txn_count", activity, "txn_count"),
        ("txn_count_under_500", activity.where(F.col("txn_count") < 500), "txn_count"),
        ("avg_amount_under_200", activity.where(F.col("avg_amount") < 200), "avg_amount"),
    )


def value_histograms(spark: SparkSession, root: str) -> DataFrame:
    """50-bin equal-width histograms of ages, tenure, amounts and activity."""
    return distributions.histogram(_series(_layers(spark, root), box=False), 50)


def density_curves(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel densities of the histogram series on a 200-point grid."""
    return distributions.density_curve(_series(_layers(spark, root), box=False), 200)


def box_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outliers of age, tenure and per-customer activity."""
    return distributions.box_summary(_series(_layers(spark, root), box=True))


# Cohorts ---------------------------------------------------------------------

def usage_by_product_count(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cohorts.usage_by_product_count(layers.silver_customers, layers.silver_transactions)


def usage_by_primary_flag(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cohorts.usage_by_primary_flag(layers.silver_customers, layers.silver_transactions)


def primary_flag_share(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.primary_flag_share(_layers(spark, root).silver_customers)


def age_validity_counts(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cohorts.age_validity_counts(layers.silver_customers, layers.silver_transactions)


def usage_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cohorts.usage_by_age_group(layers.silver_customers, layers.silver_transactions)


def category_share_by_age(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cohorts.category_share_by_age(layers.silver_customers, layers.silver_transactions,
                                         layers.category_mart, layers.settings)


def category_shift_by_age(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.category_shift_by_age(category_share_by_age(spark, root))


# Data quality ----------------------------------------------------------------

def silver_checks(spark: SparkSession, root: str) -> DataFrame:
    """The twelve silver checks as a report, whatever their outcome."""
    layers = _layers(spark, root)
    return quality.validate_tables(layers.silver_transactions, layers.silver_customers,
                                   layers.code_dictionary, layers.settings)


def validate_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the silver tables and the report of their twelve checks, then end with an error if any check failed.

    Transactions without a customer or a date are written to a quarantine table and counted beside the check they
    offend against; all others must pass.
    """
    layers = _layers(spark, root)
    transactions = publish(layers.silver_transactions.where(clean.is_complete()), "silver-transactions", "txn_date")
    quarantined = publish(layers.silver_transactions.where(~clean.is_complete()), "quarantined-transactions")
    customers = publish(layers.silver_customers, "silver-customers")
    dictionary = publish(layers.code_dictionary, "silver-mcc-mapping")
    checks = quality.validate_tables(transactions, customers, dictionary, layers.settings)
    report = publish(quality.with_quarantined(checks, quarantined), "silver-checks")
    quality.require_passed(report)
    return report


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return quality.layer_row_counts({
        "transactions": (layers.bronze_transactions, layers.silver_transactions),
        "customers": (layers.bronze_customers, layers.silver_customers),
        "mcc_mapping": (layers.bronze_codes, layers.code_dictionary),
    })


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_layers(spark, root).silver_customers)


def reconcile_report_totals(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    scoped = layers.scoped
    return quality.reconcile_report_totals({
        "category_spend": (reports.category_spend(scoped, layers.category_mart), "transaction_count", "total_spend"),
        "daily_pattern": (reports.daily_pattern(scoped), "transaction_count", "total_spend"),
        "hourly_pattern": (reports.hourly_pattern(scoped), "transaction_count", "total_spend"),
        "monthly_trend": (reports.monthly_trend(scoped), "transaction_count", "total_spend"),
        "segment_recurring": (segments.segment_recurring(scoped), "txn_count", "total_spend"),
    }, scoped, layers.settings)


def load_customer_file(spark: SparkSession, root: str) -> DataFrame:
    """Bronze customers: blank rows dropped, 25 contract columns in order; writes the bronze table."""
    return publish(_layers(spark, root).bronze_customers, "bronze-customers")


# Approximate aggregates --------------------------------------------------------

def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles over all silver transactions."""
    return approx.approx_quantiles(_layers(spark, root).silver_transactions, "amount")


def approx_merchant_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per merchant over the report scope."""
    return approx.approx_distinct_by(_layers(spark, root).scoped, ["merchant"], "customer_id").orderBy(
        F.col("transaction_count").desc(), F.col("merchant").asc_nulls_last()
    )


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active customers per transaction date."""
    dated = _layers(spark, root).silver_transactions.where(F.col("txn_date").isNotNull())
    return approx.approx_distinct_by(dated, ["txn_date"], "customer_id").orderBy("txn_date")


def customer_geo_features(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: home-state share of spend, distinct cities, share of merchants elsewhere."""
    layers = _layers(spark, root)
    return geography.geo_features(layers.silver_transactions, layers.settings)


def detect_disengaging_customers(spark: SparkSession, root: str) -> DataFrame:
    """Individuals silent for longer than ever before; logs how many of them came back later."""
    layers = _layers(spark, root)
    later = clean.clean_transactions(layers.tables.later_transactions())
    rows = layers.silver_transactions.select("customer_id", "txn_date").union(later.select("customer_id", "txn_date"))
    found = write_and_reload(silence.disengaging_customers(rows, layers.individuals, layers.settings), "disengaging")
    for row in silence.return_rates(found).collect():
        log.info("disengaging %s: %d customers, share who returned %.3f", row.disengaging, row.customers, row.returned_share)
    return found


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far individuals' features moved from the fitted period to the later one, to judge whether the segments still fit."""
    layers = _layers(spark, root)
    periods = [table.where("individual = 'Y'") for table in (layers.customer_features, layers.later_features)]
    return drift.feature_drift(*periods, features.FEATURE_COLUMNS)


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, how few others share a known purchase; logs the share whom one purchase singles out."""
    risk = write_and_reload(disclosure.reidentification_risk(_layers(spark, root).silver_transactions), "disclosure")
    log.info("share of customers singled out: %s", disclosure.singled_out(risk).first().asDict())
    return risk


# Writing jobs --------------------------------------------------------------------

def sample_customers(spark: SparkSession, root: str) -> DataFrame:
    """500 transacting individuals (seed 42) and their transactions, written below
    the checkpoint folder; returns the sampled ids with their row counts."""
    layers = _layers(spark, root)
    chosen, rows = sampling.sample_customers(layers.silver_customers, layers.silver_transactions, 500, 42)
    out = new_folder(spark, "sample")
    chosen.write.mode("overwrite").parquet(f"{out}/customers")
    layers.silver_customers.join(chosen.select("customer_id"), "customer_id", "left_semi").write.mode(
        "overwrite").parquet(f"{out}/customer_records")
    rows.write.mode("overwrite").parquet(f"{out}/transactions")
    return spark.read.parquet(f"{out}/customers")


class AnonymizationError(RuntimeError):
    """Raised when an anonymised copy still holds an original customer id."""


def anonymize_tables(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """Write shareable copies of the transaction, customer and segment tables; returns the transactions.

    Customer ids and transaction numbers become pseudonyms and addresses go; the copies still link up.  ``secret`` defaults to
    the environment variable PSEUDONYM_SECRET, so that later copies link to earlier ones; without
    either, a new one is drawn and forgotten.  Raises an error if an original customer id is left.
    """
    secret = secret or os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    tables = _layers(spark, root).tables
    originals = [tables.card_transactions().select(*TRANSACTION_FIELDS), tables.customer_records(), tables.segment_members()]
    copies = [
        publish(pseudonyms.anonymize(originals[0], secret, ("customer_id", "txn_number"), ("address",)), "anonymous-transactions"),
        publish(pseudonyms.anonymize(originals[1], secret), "anonymous-customers"),
        publish(pseudonyms.anonymize(originals[2], secret), "anonymous-segments"),
    ]
    left = pseudonyms.left_over_ids(copies, originals)
    if left:
        raise AnonymizationError(f"{left} original customer ids are left in the copies")
    return copies[0]


def rebuild_layers(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild bronze, silver and gold and publish them in the folder that `layers_folder` names."""
    return rebuild.rebuild_layers(spark, root, layers_folder(spark, root))


def layers_folder(spark: SparkSession, root: str) -> str:
    """Where the layers rebuilt from an input folder are published: the same place on every run."""
    return f"{checkpoint_root(spark)}/cardlens/layers/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def publish_report_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Write the sixteen dashboard extracts as CSV below the checkpoint folder."""
    return extracts.publish_report_extracts(spark, _layers(spark, root), new_folder(spark, "extracts"))
