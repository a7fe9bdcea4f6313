"""Incremental refresh of the gold feature table from newly arrived export files.

Each micro-batch (one export file by default) is recorded in a log of
processed export files, cleaned and appended to a silver table kept by batch
id and customer bucket; the customers it touched are recomputed from all of
their silver rows so far, reading only their buckets, and appended to the
feature change log.  The current feature table is the newest row per
customer.  Replaying a batch after a restart overwrites its own folders, so
nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.operators.clean import clean_transactions
from cardlens.operators.features import customer_features
from cardlens.streaming.exports import _run, read_exports, read_latest_rows


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.coalesce(F.col("customer_id"), F.lit(""))), F.lit(buckets)).cast("int")


def incremental_customer_features(spark: SparkSession, landing: str, customers: DataFrame, mart: DataFrame,
                                  out: str, files_per_batch: int = 1, buckets: int = 16,
                                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh features of customers touched by each arriving export file; returns the table."""
    silver_path = f"{out}/silver"

    def refresh(batch: DataFrame, epoch: int) -> None:
        batch.select("export_file").distinct().withColumn("batch", F.lit(epoch).cast("long")).write.mode(
            "overwrite").parquet(f"{out}/processed_files/b={epoch:012d}")
        rows = clean_transactions(batch).withColumn("bucket", _bucket(buckets))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{silver_path}/b={epoch:012d}")
        stored = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("b", T.LongType())])).parquet(silver_path)
        # One column of the stored rows costs far less than reading and cleaning the exports again.
        arrived = stored.where((F.col("b") == epoch) & F.col("customer_id").isNotNull())
        touched = arrived.select("customer_id", "bucket").distinct()
        # At most `buckets` values: the folders the refresh has to read.
        hit = [r.bucket for r in touched.select("bucket").distinct().collect()]
        history = stored.where((F.col("b") <= epoch) & F.col("bucket").isin(hit))
        mine = history.join(touched.select("customer_id"), "customer_id", "left_semi").drop("b", "bucket")
        fresh = customer_features(mine, customers, mart, settings)
        fresh.withColumn("_epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(
            f"{out}/changes/e={epoch:012d}"
        )

    writer = read_exports(spark, landing, files_per_batch).writeStream.foreachBatch(refresh)
    _run(writer, f"{out}/_checkpoint")
    return read_latest_rows(spark, out, "customer_id")
