"""Structured Streaming over arriving export files.

Export files land in a folder as Parquet (one sub-folder per export file,
``export_file=<name>``).  Every stream reads that folder with the file
source, which records each processed file in its checkpoint, so a restart
resumes after the last committed batch and never reads a file twice.
Sinks are idempotent per batch id: a replayed batch overwrites the folder
it wrote before, so output is exactly-once.

Aggregates keep their state in the state store without a watermark on
purpose: late rows of any delay must still revise their date.  The state is
one row per date (or per date and category, or per customer), so it grows
with the key space, not with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import from_minor_units, minor_units, round_half_away
from cardlens.operators.clean import clean_transactions, scope_transactions
from cardlens.operators.codes import with_category
from cardlens.sources.schemas import TRANSACTION_FIELDS

DATE_STATE_PARTITIONS = 4  # a row per date, or per date and category
CUSTOMER_STATE_PARTITIONS = 32

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TRANSACTION_FIELDS]
    + [T.StructField("received_at", T.TimestampType(), True), T.StructField("export_file", T.StringType(), True)]
)


def read_exports(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of bronze rows from the export files landing under ``landing``."""
    return (
        spark.readStream.schema(BRONZE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", landing)
        .parquet(landing)
    )


def backlog_batch(waiting: int, least: int = 1, batches: int = 24) -> int:
    """Files per batch with which a backlog of ``waiting`` files drains in at most ``batches`` batches.

    Every batch has fixed costs (its log, its state and its published version), so a long backlog goes in larger batches.
    """
    return max(least, math.ceil(waiting / batches))


def _run(query_builder, checkpoint: str, spark: SparkSession | None = None, state_partitions: int | None = None) -> None:
    """Start a stream with an available-now trigger and wait until it has drained.

    ``state_partitions`` bounds the partitions of a new stream's state, each of which costs files and a task in every
    batch; a restarted stream keeps the number in its checkpoint.
    """
    builder = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if state_partitions is None:
        query = builder.start()
    else:
        usual = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(min(int(usual), state_partitions)))
        try:
            query = builder.start()  # the stream keeps the settings it starts with
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", usual)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Silver --------------------------------------------------------------------------

def stream_silver_transactions(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1) -> DataFrame:
    """Clean arriving rows into a date-partitioned silver table; returns the table.

    The file sink commits each batch in its own log, so the table read back
    holds every committed batch exactly once, even after a restart.
    """
    silver = clean_transactions(read_exports(spark, landing, files_per_batch))
    writer = silver.writeStream.format("parquet").partitionBy("txn_date").option("path", f"{out}/table")
    _run(writer, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table").select(*silver.columns)


# Published aggregates --------------------------------------------------------------

def _publish_versions(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing the complete result of batch ``epoch`` as version ``epoch``."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/versions/v={epoch:012d}")

    return write


def read_latest_version(spark: SparkSession, out: str) -> DataFrame:
    """The newest published version of a complete-mode aggregate."""
    versions = spark.read.parquet(f"{out}/versions")
    latest = versions.agg(F.max("v").alias("v"))
    # latest is a single row naming the newest version.
    return versions.join(F.broadcast(latest), "v", "left_semi").drop("v")


def stream_daily_spend(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and exact spend per transaction date, revised as late rows arrive."""
    silver = clean_transactions(read_exports(spark, landing, files_per_batch))
    agg = silver.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(minor_units("amount", settings.money_scale)).alias("_spend"),
    ).select("txn_date", "count",
             round_half_away(from_minor_units("_spend", settings.money_scale), 2).alias("total_amount"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publish_versions(out))
    _run(writer, f"{out}/_checkpoint", spark, DATE_STATE_PARTITIONS)
    return read_latest_version(spark, out).orderBy(F.col("txn_date").asc_nulls_last())


def stream_category_spend(spark: SparkSession, landing: str, segments: DataFrame, mart: DataFrame, out: str,
                          files_per_batch: int = 1, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows and spend per date and category for segmented customers in the report window."""
    silver = clean_transactions(read_exports(spark, landing, files_per_batch))
    # Unless the segments are broadcast, the join follows their partitions, not the few of the state.
    dealt = segments.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    scoped = scope_transactions(silver, dealt, settings)
    tagged = with_category(scoped, mart, settings.unknown_category, settings)
    agg = tagged.groupBy("txn_date", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(minor_units("amount", settings.money_scale)).alias("_spend"),
    ).select("txn_date", "category", "transaction_count",
             round_half_away(from_minor_units("_spend", settings.money_scale), 2).alias("total_spend"))
    writer = agg.writeStream.outputMode("complete").foreachBatch(_publish_versions(out))
    _run(writer, f"{out}/_checkpoint", spark, DATE_STATE_PARTITIONS)
    return read_latest_version(spark, out).orderBy("txn_date", "category")


# Per-customer state ------------------------------------------------------------------

def _append_changes(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending the rows updated in batch ``epoch`` to a change log."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{out}/changes/e={epoch:012d}"
        )

    return write


def read_latest_rows(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Current table of a change log: the newest row of each key."""
    changes = spark.read.parquet(f"{out}/changes")
    newest = Window.partitionBy(key).orderBy(F.col("_epoch").desc())
    return changes.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", "_epoch", "e")


def stream_customer_totals(spark: SparkSession, landing: str, out: str, files_per_batch: int = 1,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Running rows, exact spend and latest date per customer id.

    Update mode emits only the customers a batch changed; they are appended
    to a change log whose newest row per customer is the current table.
    """
    silver = clean_transactions(read_exports(spark, landing, files_per_batch))
    agg = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(minor_units("amount", settings.money_scale)).alias("_spend"),
        F.max("txn_date").alias("last_txn_date"),
    ).select("customer_id", "txn_count", from_minor_units("_spend", settings.money_scale).alias("total_spend"),
             "last_txn_date")
    writer = agg.writeStream.outputMode("update").foreachBatch(_append_changes(out))
    _run(writer, f"{out}/_checkpoint", spark, CUSTOMER_STATE_PARTITIONS)
    return read_latest_rows(spark, out, "customer_id").orderBy(F.col("customer_id").asc_nulls_last())
