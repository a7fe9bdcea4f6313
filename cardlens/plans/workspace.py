"""Output folders below the cluster's shared checkpoint folder.

Jobs that write tables (layer rebuilds, streams, incremental refreshes,
fitted models) write below the folder named by ``spark.checkpoint.dir`` (or
the SparkContext checkpoint folder), which a cluster points at shared
storage, so a lost executor never takes written output with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkspaceError(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/cardlens/{purpose}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Cuts the lineage like a checkpoint but stores columnar files, so the
    table is computed once and later scans read only the columns they need.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder; return the table.

    With ``partition_by`` the table is stored in one folder per value of that
    column, so date filters prune whole folders.  The returned DataFrame reads
    the written files, with the columns in their original order.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    if partition_by:
        # A value's rows are gathered before writing, and a very common value is split, so files are neither tiny nor huge.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
