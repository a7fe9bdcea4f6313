"""Lazy bronze, silver and gold layers over one folder of input tables.

``Layers`` builds each derived table once per instance as a lazy DataFrame;
nothing is computed until a job acts on it, so Catalyst sees one plan from
the Parquet scan to the report and prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlens.config import DEFAULT_SETTINGS, LATER_SETTINGS, Settings
from cardlens.operators import clean, codes, features, segments
from cardlens.sources.customer_file import load_customer_file
from cardlens.sources.tables import TableFolder


class Layers:
    """The medallion layers of one input folder."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS):
        self.spark = spark
        self.settings = settings
        self.tables = TableFolder(spark, root, settings)

    # Bronze -------------------------------------------------------------
    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return self.tables.card_transactions()

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return load_customer_file(self.tables.customer_records())

    @cached_property
    def bronze_codes(self) -> DataFrame:
        return self.tables.mcc_codes()

    # Silver -------------------------------------------------------------
    @cached_property
    def silver_transactions(self) -> DataFrame:
        return clean.clean_transactions(self.bronze_transactions)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return clean.clean_customers(self.bronze_customers)

    @cached_property
    def code_dictionary(self) -> DataFrame:
        return clean.clean_code_dictionary(self.bronze_codes)

    @cached_property
    def individuals(self) -> DataFrame:
        from pyspark.sql import functions as F

        return self.silver_customers.where(F.col("individual") == "Y")

    # Gold ---------------------------------------------------------------
    @cached_property
    def category_mart(self) -> DataFrame:
        return codes.categorize_codes(self.code_dictionary, self.tables.category_rules(), self.settings)

    @cached_property
    def customer_features(self) -> DataFrame:
        return features.customer_features(
            self.silver_transactions, self.silver_customers, self.category_mart, self.settings
        )

    @cached_property
    def later_features(self) -> DataFrame:
        """The feature table of the later period, from the transactions that followed."""
        later = clean.clean_transactions(self.tables.later_transactions())
        return features.customer_features(later, self.silver_customers, self.category_mart, LATER_SETTINGS)

    @cached_property
    def segment_members(self) -> DataFrame:
        return self.tables.segment_members()

    @cached_property
    def scoped(self) -> DataFrame:
        return clean.scope_transactions(self.silver_transactions, self.segment_members, self.settings)

    @cached_property
    def segmented(self) -> DataFrame:
        return segments.segmented_features(self.customer_features, self.segment_members)
