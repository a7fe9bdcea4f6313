"""Bronze to silver cleaning, report scoping and location helpers.

Every cleaning step is a narrow projection or filter except the customer key
check, which needs one aggregation by customer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import (
    city_of, lenient_amount, lenient_date, lenient_int, lenient_smallint,
    pad_code, state_of, yes_flag,
)
from cardlens.sources.schemas import CUSTOMER_FIELDS, SERVICE_FLAGS, SMALLINT_FIELDS

SILVER_TRANSACTION_COLUMNS: tuple[str, ...] = (
    "address", "city_state", "mcc", "merchant", "txn_code", "txn_code_desc",
    "txn_type", "txn_type_desc", "txn_number", "amount", "txn_date",
    "time_hhmmss", "recurring", "customer_id", "export_file", "received_at",
)


def clean_transactions(bronze: DataFrame) -> DataFrame:
    """Silver transactions from bronze rows.

    Keeps rows whose amount text is a finite decimal above zero (zero,
    negative, empty and non-numeric amounts go); pads the code to four
    characters; parses yyyy-mm-dd / yyyy/mm/dd dates (others become NULL, the
    row stays) and the packed local time.  Repeats and re-deliveries are all
    kept: no key is enforced.  Delivery columns pass through when present.
    """
    amount = lenient_amount("amount")
    typed = {
        "mcc": pad_code("mcc"),
        "amount": amount,
        "txn_date": lenient_date("txn_date"),
        "time_hhmmss": lenient_int("time_hhmmss"),
    }
    cols = [c for c in SILVER_TRANSACTION_COLUMNS if c in bronze.columns]
    return bronze.where(amount > F.lit(0.0)).select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in cols]
    )


def is_complete() -> Column:
    """Whether a silver transaction has a customer and a date; the others are kept apart, in quarantine."""
    return F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull()


def drop_ambiguous_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is non-empty and occurs exactly once.

    Every copy of a repeated key is dropped, identical copies too.  This is
    one hash aggregation keyed on ``key`` with a map-side partial count, so
    a key held by a third of all rows is combined before the shuffle instead
    of being gathered into a single task.
    """
    other = [c for c in df.columns if c != key]
    candidates = df.where(F.col(key).isNotNull() & (F.col(key) != ""))
    grouped = candidates.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.any_value(F.struct(*other)).alias("_row"),
    )
    return grouped.where(F.col("_copies") == 1).select(
        key, *[F.col(f"_row.{c}").alias(c) for c in other]
    ).select(*df.columns)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Silver customers: one typed row per unambiguous customer id.

    Numeric fields become smallints (rounded half away from zero), the
    onboarding date a date, the six services booleans (exactly 'Yes' is
    true); Y/N product flags stay text.
    """
    unique = drop_ambiguous_keys(bronze.select(*CUSTOMER_FIELDS), "customer_id")
    exprs = []
    for c in CUSTOMER_FIELDS:
        if c in SMALLINT_FIELDS:
            exprs.append(lenient_smallint(c).alias(c))
        elif c in SERVICE_FLAGS:
            exprs.append(yes_flag(c).alias(c))
        elif c == "customer_since":
            exprs.append(lenient_date(c).alias(c))
        else:
            exprs.append(F.col(c))
    return unique.select(*exprs)


def clean_code_dictionary(bronze: DataFrame) -> DataFrame:
    """Code dictionary: codes padded to four, counts typed, missing labels 'Unknown'."""
    return bronze.select(
        pad_code("mcc").alias("mcc"),
        lenient_int("txn_count").alias("txn_count"),
        F.when(F.col("label").isNull() | (F.col("label") == ""), F.lit("Unknown"))
        .otherwise(F.col("label")).alias("label"),
    )


def scope_transactions(silver: DataFrame, segments: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Report population: silver rows in the report window of segmented customers.

    Segment assignments are one row per customer and grow with the customer
    base, so the join is left to Spark: a broadcast when the statistics say
    the table is small, otherwise a sort-merge join whose skewed fact
    partitions adaptive execution splits.
    """
    seg = segments.select("customer_id", "cluster", "cluster_name")
    in_window = silver.where(
        F.col("txn_date").between(F.lit(settings.report_start), F.lit(settings.report_end))
    )
    return in_window.join(seg, "customer_id", "inner").select(
        *SILVER_TRANSACTION_COLUMNS, "cluster", "cluster_name"
    )


def split_location(df: DataFrame, col: str = "city_state", normalize: bool = False) -> DataFrame:
    """Add ``city`` and ``state``; with ``normalize`` the city is trimmed and upper-cased."""
    city = city_of(col)
    if normalize:
        city = F.upper(F.trim(city))
    return df.withColumn("city", city).withColumn("state", state_of(col))


def split_locations(silver: DataFrame) -> DataFrame:
    """Distinct location texts with their city, state, normalised city and row count."""
    counted = silver.where(F.col("city_state").isNotNull()).groupBy("city_state").agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    return counted.select(
        "city_state",
        city_of("city_state").alias("city"),
        state_of("city_state").alias("state"),
        F.upper(F.trim(city_of("city_state"))).alias("city_norm"),
        "txn_count",
    )


def missing_location_rows(silver: DataFrame) -> DataFrame:
    """Silver rows whose location is NULL, exactly empty or exactly 'NA'."""
    loc = F.col("city_state")
    return silver.where(loc.isNull() | loc.isin("", "NA"))
