"""Customer profiling over the clean customer table.

Every profile is one aggregation over the customer dimension; flag counts
are computed together in a single pass and unpivoted afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.functions.columns import indicator, round_half_away
from cardlens.sources.schemas import ACCOUNT_COUNTS, PRODUCT_FLAGS, SERVICE_FLAGS


def holds(flag: str) -> Column:
    """True when a Y/N product flag is exactly 'Y' or a service flag is true."""
    return F.coalesce(F.col(flag), F.lit(False)) if flag in SERVICE_FLAGS else F.col(flag) == F.lit("Y")


def customer_overview(customers: DataFrame) -> DataFrame:
    """Rows, distinct ids, individuals ('Y') and non-individuals ('N')."""
    return customers.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_if(F.col("individual") == "Y").alias("individuals"),
        F.count_if(F.col("individual") == "N").alias("non_individuals"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count per value of each column, NULL included, most frequent first.

    Each row is stacked once per column so all columns share one aggregation.
    """
    cols = list(cols)
    stacked = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("p")
    ).select("p.*")
    return (
        stacked.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("count"))
        .orderBy("attribute", F.col("count").desc(), F.col("value").asc_nulls_last())
    )


def cross_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts per (a, b) pair, NULLs as values; a ascending, then count descending."""
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col(a).asc_nulls_last(), F.col("count").desc(), F.col(b).asc_nulls_last()
    )


def numeric_summary(df: DataFrame, measures: Sequence[str], digits: int = 1) -> DataFrame:
    """Per measure: total rows, non-NULL count, min, max, mean and exact median."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, m in enumerate(measures):
        v = F.col(m).cast("double")
        aggs += [
            F.count(v).alias(f"n{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"mu{i}"), F.median(v).alias(f"me{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("measure"),
            F.col("_total").alias("total"),
            F.col(f"n{i}").alias("non_null"),
            round_half_away(f"lo{i}", digits).alias("min_value"),
            round_half_away(f"hi{i}", digits).alias("max_value"),
            round_half_away(f"mu{i}", digits).alias("mean_value"),
            round_half_away(f"me{i}", digits).alias("median_value"),
        )
        for i, m in enumerate(measures)
    ]))
    return one.select(rows.alias("r")).select("r.*")


def extreme_age_rollup(customers: DataFrame, limit: int = 100) -> DataFrame:
    """Customers per age above ``limit`` plus a total row (age NULL), total first.

    The total is always present, 0 when no age exceeds the limit.
    """
    over = customers.where(F.col("age") > limit)
    per_age = over.groupBy("age").agg(F.count(F.lit(1)).alias("customers"))
    total = over.agg(F.count(F.lit(1)).alias("customers")).select(
        F.lit(None).cast("smallint").alias("age"), "customers"
    )
    return per_age.unionByName(total).orderBy(F.col("age").desc_nulls_first())


def tenure_months(customers: DataFrame) -> DataFrame:
    """Relationship length in months and years for customers with known years."""
    months = F.col("tenure_years").cast("int") * 12 + F.col("tenure_extra_months").cast("int")
    return customers.where(F.col("tenure_years").isNotNull()).select(
        "customer_id", months.alias("total_months"), (months.cast("double") / F.lit(12.0)).alias("tenure_in_years")
    )


def flag_penetration(customers: DataFrame, products: Sequence[str] = PRODUCT_FLAGS,
                     services: Sequence[str] = SERVICE_FLAGS) -> DataFrame:
    """Holders and percent of all customers (1 decimal) for each product and service."""
    flags = [(f, "product") for f in products] + [(f, "service") for f in services]
    counted = customers.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(holds(f)).alias(f) for f, _ in flags]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("flag"), F.lit(kind).alias("kind"), F.col(f).alias("holders")) for f, kind in flags
    ]))
    return counted.select("_n", rows.alias("r")).select(
        "r.flag", "r.kind", "r.holders",
        round_half_away(F.try_divide(F.col("r.holders") * F.lit(100.0), F.col("_n").cast("double")), 1).alias("pct"),
    )


# Holding groups of the long-form holdings table: (group, label, flag).
HOLDING_TYPES: tuple[tuple[str, str, str], ...] = (
    ("cards", "ATM Card", "atm_card"),
    ("cards", "Debit Card", "debit_card"),
    ("cards", "Credit Card", "credit_card"),
    ("accounts", "Deposit", "deposit"),
    ("accounts", "Time Deposit", "time_deposit"),
    ("accounts", "Loan", "loan"),
    ("services", "Wealth", "svc_wealth"),
    ("services", "Payroll", "svc_payroll"),
    ("services", "Merchant", "svc_merchant"),
    ("services", "TPS", "svc_treasury"),
    ("services", "Pling", "svc_pling"),
    ("services", "ABLE", "svc_able"),
)


def holdings_by_type(customers: DataFrame, types: Sequence[tuple[str, str, str]] = HOLDING_TYPES) -> DataFrame:
    """Long-form holder count and percent per holding group and type; zeros kept."""
    counted = customers.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(holds(f)).alias(f"c{i}") for i, (_, _, f) in enumerate(types)]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(g).alias("holding_group"), F.lit(label).alias("holding_type"), F.col(f"c{i}").alias("count"))
        for i, (g, label, _) in enumerate(types)
    ]))
    return counted.select("_n", rows.alias("r")).select(
        "r.holding_group", "r.holding_type", "r.count",
        round_half_away(F.try_divide(F.col("r.count") * F.lit(100.0), F.col("_n").cast("double")), 1).alias("pct"),
    )


def account_count_stats(customers: DataFrame, counts: Sequence[str] = ACCOUNT_COUNTS) -> DataFrame:
    """Mean (2 decimals) and maximum of each account count."""
    names = {"n_checking": "checking", "n_time_deposits": "time_deposits", "n_loans": "loans",
             "n_credit_cards": "credit_cards"}
    return customers.agg(
        *[round_half_away(F.avg(c), 2).alias(f"avg_{names.get(c, c)}") for c in counts],
        *[F.max(c).alias(f"max_{names.get(c, c)}") for c in counts],
    )


def holdings_per_customer(customers: DataFrame) -> DataFrame:
    """Customers by number of cards held (0-3) and by number of accounts held (0-3)."""
    cards = sum((indicator(holds(f)) for f in ("atm_card", "debit_card", "credit_card")), F.lit(0))
    accounts = sum((indicator(holds(f)) for f in ("deposit", "time_deposit", "loan")), F.lit(0))
    both = customers.select(
        F.explode(F.array(
            F.struct(F.lit("cards").alias("kind"), cards.cast("int").alias("holdings")),
            F.struct(F.lit("accounts").alias("kind"), accounts.cast("int").alias("holdings")),
        )).alias("p")
    ).select("p.*")
    return both.groupBy("kind", "holdings").agg(F.count(F.lit(1)).alias("customers")).orderBy(
        F.col("kind").desc(), "holdings"
    )
