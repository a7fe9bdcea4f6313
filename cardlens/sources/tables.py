"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.sources.schemas import INPUT_SCHEMAS


class MissingInputError(FileNotFoundError):
    """Raised when a required input table is absent."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on the local disk or on any storage that the session reaches."""
    if "://" in path:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))
    return os.path.exists(path)


class TableFolder:
    """Reads named Parquet tables under one root folder.

    The bronze card transactions are read as delivered; every derived layer
    is a lazy DataFrame built from them, so filters and column pruning reach
    the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def require(self, *names: str) -> None:
        missing = [n for n in names if not self.exists(n)]
        if missing:
            raise MissingInputError(f"missing input tables under {self.root}: {', '.join(missing)}")

    def read(self, name: str) -> DataFrame:
        """Scan a table with its declared schema (inferred only for unknown tables)."""
        schema = INPUT_SCHEMAS.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    # Named inputs -----------------------------------------------------
    def card_transactions(self) -> DataFrame:
        return self.read("card_transactions")

    def later_transactions(self) -> DataFrame:
        return self.read("later_transactions")

    def export_lines(self) -> DataFrame:
        return self.read("export_lines")

    def customer_records(self) -> DataFrame:
        return self.read("customer_records")

    def segment_members(self) -> DataFrame:
        return self.read("segment_members")

    def mcc_codes(self) -> DataFrame:
        return self.read("mcc_codes")

    def category_rules(self) -> DataFrame:
        return self.read("category_rules")

    def label_overrides(self) -> DataFrame:
        return self.read("label_overrides")

    def code_page_text(self) -> DataFrame:
        return self.read("code_page_text")

    def code_page_rows(self) -> DataFrame:
        return self.read("code_page_rows")
