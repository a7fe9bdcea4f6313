"""The gold behavioural profile: 55 features per known, active customer.

No aggregate over fact rows keeps a growing state per customer, and the fact rows are read twice.
Totals, deviations, categories, months and active days are one aggregation with fixed-size buffers.  Counts per
(customer, merchant, amount) give both the exact median and the loyalty features.  All combine before the shuffle,
so a customer holding a large share of all rows never reaches one task uncombined; the joins that follow are
between customer-level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import (
    from_minor_units, indicator, is_weekend, minor_units, round_half_away, safe_ratio,
)
from cardlens.operators.codes import with_category

SPEND_FEATURES = (
    "total_spend", "transaction_count", "avg_transaction_amount", "median_transaction_amount",
    "std_transaction_amount", "max_transaction_amount", "min_transaction_amount",
)
SHARE_FEATURES = tuple(f"{p}_share" for _, p in DEFAULT_SETTINGS.categories)
TEMPORAL_FEATURES = (
    "weekend_share", "avg_transactions_per_week",
    "dec_to_nov_daily_spend_ratio", "jan_to_dec_daily_spend_ratio",
)
MERCHANT_FEATURES = (
    "unique_merchants", "top_merchant_share", "repeat_merchant_rate",
    "repeat_transaction_rate", "avg_visits_per_merchant",
)
DEMOGRAPHIC_FEATURES = (
    "age", "tenure_years", "n_checking", "n_time_deposits", "n_loans", "n_credit_cards",
    "is_male", "is_female", "has_deposit", "has_loan", "has_creditcard", "has_atm", "has_debit",
    "is_primary", "is_wealth", "is_payroll", "is_pling", "is_able",
)
TREND_FEATURES = ("dec_to_nov_avg_amount_ratio", "jan_to_dec_avg_amount_ratio")
FEATURE_COLUMNS: tuple[str, ...] = (
    SPEND_FEATURES + SHARE_FEATURES + TEMPORAL_FEATURES + MERCHANT_FEATURES
    + DEMOGRAPHIC_FEATURES + TREND_FEATURES
)


def window_rows(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Silver rows dated inside the feature window (both ends included)."""
    return silver.where(
        F.col("txn_date").between(F.lit(settings.feature_start), F.lit(settings.feature_end))
    )


def _month_key(date_col: str = "txn_date") -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def _month_tags(settings: Settings) -> list[tuple[str, int]]:
    return [(f"m{i}", y * 100 + m) for i, (y, m) in enumerate(settings.months)]


def purchase_counts(rows: DataFrame) -> DataFrame:
    """Rows ``n`` per customer id, merchant and amount; what is built on it shares one shuffle."""
    return rows.groupBy("customer_id", "merchant", "amount").agg(F.count(F.lit(1)).alias("n"))


def median_amounts(purchases: DataFrame) -> DataFrame:
    """Exact median amount per customer id, ranked over distinct amounts with their counts."""
    counts = purchases.groupBy("customer_id", "amount").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("customer_id")
    placed = counts.select(
        "customer_id", "amount", F.sum("n").over(own.orderBy("amount")).alias("upto"), F.sum("n").over(own).alias("all"))
    upper = F.min(F.when(2 * F.col("upto") > F.col("all"), F.col("amount")))
    lower = F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("amount")))
    return placed.groupBy("customer_id").agg(((lower + upper) / 2).alias("_median"))


def join_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables with one row per customer id; the NULL id is a customer like any other."""
    named = right.withColumnRenamed("customer_id", "_id")
    return left.join(named, left["customer_id"].eqNullSafe(named["_id"]), "left").drop("_id")


def customer_aggregates(rows: DataFrame, mart: DataFrame | None = None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """One row of totals per customer id (the NULL id is one group).

    Spend (in exact minor units), counts and the sample deviation; spend, rows and distinct days per compared month; spend
    per category when the category ``mart`` is given.  A month's days are kept as one bit each.
    """
    amt = minor_units("amount", settings.money_scale)
    month, day = _month_key(), F.expr("shiftleft(1L, day(txn_date))")
    aggs = [
        F.sum(amt).alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.stddev_samp("amount").alias("_std"),
        F.max("amount").alias("_max"),
        F.min("amount").alias("_min"),
        F.count_if(is_weekend("txn_date")).alias("_weekend"),
    ]
    if mart is not None:
        aggs += [F.sum(F.when(F.col("category") == category, amt)).alias(f"_cat{i}") for i, (category, _) in enumerate(settings.categories)]
    for tag, key in _month_tags(settings):
        in_month = month == F.lit(key)
        aggs += [F.sum(F.when(in_month, amt)).alias(f"_{tag}_spend"), F.count_if(in_month).alias(f"_{tag}_rows"),
                 F.bit_count(F.coalesce(F.bit_or(F.when(in_month, day)), F.lit(0).cast("long"))).alias(f"_{tag}_days")]
    tagged = rows if mart is None else with_category(rows, mart, settings.default_category, settings)
    return tagged.groupBy("customer_id").agg(*aggs)


def spend_columns(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    total = from_minor_units("_total", settings.money_scale)
    return [
        total.alias("total_spend"),
        F.col("_rows").cast("long").alias("transaction_count"),
        round_half_away(F.try_divide(total, F.col("_rows").cast("double")), 2).alias("avg_transaction_amount"),
        round_half_away("_median", 2).alias("median_transaction_amount"),
        round_half_away("_std", 2).alias("std_transaction_amount"),
        F.col("_max").alias("max_transaction_amount"),
        F.col("_min").alias("min_transaction_amount"),
    ]


def share_columns(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    return [
        F.coalesce(round_half_away(safe_ratio(from_minor_units(f"_cat{i}", settings.money_scale),
                                              from_minor_units("_total", settings.money_scale)), 4), F.lit(0.0))
        .alias(f"{prefix}_share")
        for i, (_, prefix) in enumerate(settings.categories)
    ]


def _month_ratio(later: str, earlier: str, kind: str, scale: int = 2) -> Column:
    """Later month's value over the earlier month's, NULL when either is empty."""
    def value(tag: str) -> Column:
        den = F.col(f"_{tag}_days") if kind == "daily" else F.col(f"_{tag}_rows")
        spend = from_minor_units(f"_{tag}_spend", scale)
        return F.when(F.col(f"_{tag}_rows") > 0, safe_ratio(spend, den))

    return round_half_away(F.try_divide(value(later), value(earlier)), 4)


def temporal_columns(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    weeks = F.lit(settings.feature_week_divisor)
    return [
        round_half_away(safe_ratio(F.col("_weekend"), F.col("_rows")), 4).alias("weekend_share"),
        round_half_away(F.col("_rows").cast("double") / weeks, 2).alias("avg_transactions_per_week"),
        _month_ratio("m1", "m0", "daily", settings.money_scale).alias("dec_to_nov_daily_spend_ratio"),
        _month_ratio("m2", "m1", "daily", settings.money_scale).alias("jan_to_dec_daily_spend_ratio"),
    ]


def trend_columns(settings: Settings = DEFAULT_SETTINGS) -> list[Column]:
    return [
        _month_ratio("m1", "m0", "mean", settings.money_scale).alias("dec_to_nov_avg_amount_ratio"),
        _month_ratio("m2", "m1", "mean", settings.money_scale).alias("jan_to_dec_avg_amount_ratio"),
    ]


def merchant_features(purchases: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Loyalty features from visits v and spend s per (customer, merchant) group.

    A NULL merchant is a group but not a unique merchant.
    """
    amt = minor_units("amount", settings.money_scale)
    groups = purchases.groupBy("customer_id", "merchant").agg(
        F.sum("n").alias("v"), F.sum(F.col("n") * amt).alias("s")
    )
    per_customer = groups.groupBy("customer_id").agg(
        F.count("merchant").alias("unique_merchants"),
        F.max("s").alias("_max_s"),
        F.sum("s").alias("_sum_s"),
        F.count_if(F.col("v") > 1).alias("_repeat_groups"),
        F.count(F.lit(1)).alias("_groups"),
        F.sum(F.col("v") - 1).alias("_repeat_visits"),
        F.sum("v").alias("_visits"),
    )
    return per_customer.select(
        "customer_id",
        F.col("unique_merchants").cast("long"),
        round_half_away(safe_ratio(from_minor_units("_max_s", settings.money_scale),
                                   from_minor_units("_sum_s", settings.money_scale)), 4).alias("top_merchant_share"),
        round_half_away(safe_ratio(F.col("_repeat_groups"), F.col("_groups")), 4).alias("repeat_merchant_rate"),
        round_half_away(safe_ratio(F.col("_repeat_visits"), F.col("_visits")), 4).alias("repeat_transaction_rate"),
        round_half_away(safe_ratio(F.col("_visits"), F.col("_groups")), 2).alias("avg_visits_per_merchant"),
    )


def demographic_columns() -> list[Column]:
    def yes(c: str) -> Column:
        return indicator(F.col(c) == "Y")

    def true(c: str) -> Column:
        return indicator(F.col(c))

    return [
        F.col("age"), F.col("tenure_years"), F.col("n_checking"), F.col("n_time_deposits"),
        F.col("n_loans"), F.col("n_credit_cards"),
        indicator(F.col("gender") == "M").alias("is_male"),
        indicator(F.col("gender") == "F").alias("is_female"),
        yes("deposit").alias("has_deposit"),
        yes("loan").alias("has_loan"),
        yes("credit_card").alias("has_creditcard"),
        yes("atm_card").alias("has_atm"),
        yes("debit_card").alias("has_debit"),
        yes("primary_flag").alias("is_primary"),
        true("svc_wealth").alias("is_wealth"),
        true("svc_payroll").alias("is_payroll"),
        true("svc_pling").alias("is_pling"),
        true("svc_able").alias("is_able"),
    ]


# Individual feature groups ------------------------------------------------

def spend_features(silver: DataFrame, customers: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Seven spending statistics per clean customer with window rows."""
    rows = window_rows(silver, settings)
    known = customer_aggregates(rows, settings=settings).join(customers.select("customer_id"), "customer_id", "left_semi")
    known = known.join(median_amounts(purchase_counts(rows)), "customer_id")
    return known.select("customer_id", *spend_columns(settings))


def category_shares(silver: DataFrame, mart: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """19 category shares of window spend per customer id (known or not)."""
    agg = customer_aggregates(window_rows(silver, settings), mart, settings)
    return agg.select("customer_id", *share_columns(settings))


def temporal_features(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Weekend share, weekly rate and month-over-month daily spend per customer id."""
    agg = customer_aggregates(window_rows(silver, settings), settings=settings)
    return agg.select("customer_id", *temporal_columns(settings))


def trend_features(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Month-over-month change of the mean amount per customer id."""
    agg = customer_aggregates(window_rows(silver, settings), settings=settings)
    return agg.select("customer_id", *trend_columns(settings))


def customer_merchant_features(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merchant loyalty features per customer id over the feature window."""
    return merchant_features(purchase_counts(window_rows(silver, settings)), settings)


def demographic_features(customers: DataFrame, silver: DataFrame,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """18 demographic and holding features per clean customer active in the window."""
    active = window_rows(silver, settings).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(active, "customer_id", "left_semi").select("customer_id", *demographic_columns())


def customer_features(silver: DataFrame, customers: DataFrame, mart: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gold feature table: customer_id, individual and the 55 features.

    One row per clean customer with at least one window row; individuals and
    businesses alike.
    """
    rows = window_rows(silver, settings)
    purchases = purchase_counts(rows)
    known = customer_aggregates(rows, mart, settings).join(customers, "customer_id", "inner")
    known = known.join(median_amounts(purchases), "customer_id")
    merchants = merchant_features(purchases, settings)
    wide = known.select(
        "customer_id", "individual",
        *spend_columns(settings), *share_columns(settings), *temporal_columns(settings),
        *demographic_columns(), *trend_columns(settings),
    )
    joined = wide.join(merchants, "customer_id", "left")
    return joined.select("customer_id", "individual", *FEATURE_COLUMNS)
