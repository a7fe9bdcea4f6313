"""Full, repeatable rebuild of the bronze, silver and gold tables.

Inputs are checked before anything is written, and gold is built from the
written silver tables once these have passed every check.  Each run writes a
version folder of its own and publishes it as its last step, so later jobs
read the newest complete version and never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.operators import clean, codes, features, quality
from cardlens.plans.layers import Layers

REQUIRED_INPUTS = ("card_transactions", "customer_records", "mcc_codes", "category_rules", "segment_members")


class RebuildFailed(RuntimeError):
    """Raised when silver fails validation; ``written`` lists the tables already written."""

    def __init__(self, message: str, written: list[tuple[str, str, int]]):
        super().__init__(message)
        self.written = written


def rebuild_layers(spark: SparkSession, root: str, out: str,
                   settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Write bronze, silver and (when silver passes every check) gold, and publish them under ``out``.

    Cleaned transactions without a customer or a date go to
    ``silver/quarantined_transactions``, all others to ``silver/transactions``.
    Returns one row per written table with its row count.  Raises
    ``MissingInputError`` before writing when an input is absent, and
    ``RebuildFailed`` (after bronze and silver, before gold) when a check
    fails; the version published before then stays the current one.
    """
    layers = Layers(spark, root, settings)
    layers.tables.require(*REQUIRED_INPUTS)
    version = f"version-{uuid.uuid4().hex[:12]}"
    written: list[tuple[str, str, int]] = []

    def write(layer: str, name: str, df: DataFrame, partition: str | None = None) -> DataFrame:
        path = f"{out}/{version}/{layer}/{name}"
        writer = df.write.partitionBy(partition) if partition else df.write
        writer.parquet(path)
        table = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        written.append((layer, name, table.count()))
        return table

    write("bronze", "transactions", layers.bronze_transactions)
    write("bronze", "customers", layers.bronze_customers)
    write("bronze", "mcc_mapping", layers.bronze_codes)
    complete = clean.is_complete()
    # one file per date and task would be too many; a date's rows go to a few tasks
    dated = layers.silver_transactions.where(complete).repartition("txn_date", F.pmod(F.xxhash64("txn_number"), F.lit(8)))
    transactions = write("silver", "transactions", dated, "txn_date")
    write("silver", "quarantined_transactions", layers.silver_transactions.where(~complete))
    customers = write("silver", "customers", layers.silver_customers)
    dictionary = write("silver", "mcc_mapping", layers.code_dictionary)

    try:
        quality.require_passed(quality.validate_tables(transactions, customers, dictionary, settings))
    except quality.QualityCheckError as err:
        raise RebuildFailed(str(err), written) from err

    mart = write("gold", "mcc_categories", codes.categorize_codes(dictionary, layers.tables.category_rules(), settings))
    write("gold", "customer_features", features.customer_features(transactions, customers, mart, settings))
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at")).write.mode(
        "append").parquet(f"{out}/published")
    return spark.createDataFrame(written, "layer string, table_name string, row_count long")


def published_table(spark: SparkSession, out: str, layer: str, name: str) -> DataFrame:
    """A table of the version that the last complete rebuild published under ``out``."""
    newest = spark.read.parquet(f"{out}/published").agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(f"{out}/{newest}/{layer}/{name}")
