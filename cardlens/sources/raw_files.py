"""Load delivered files into bronze tables: export text files and the customer, code and rule CSV files.

Every value stays text.  Export files are split by line, so large ones are read by many tasks.  A CSV
value may hold line breaks, so each CSV file is read by one task; large deliveries come as several files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from cardlens.functions.columns import empty_to_null
from cardlens.sources.customer_file import conform_columns, load_customer_file
from cardlens.sources.export_text import repair_export_lines
from cardlens.sources.schemas import CODE_FIELDS, CUSTOMER_FIELDS, RULE_FIELDS, TRANSACTION_FIELDS
from cardlens.sources.tables import MissingInputError, path_exists

@dataclass(frozen=True)
class RawFiles:
    """Where a delivery lies; each path is a file or a folder of files."""

    exports: str
    customers: str
    codes: str
    rules: str

    @classmethod
    def below(cls, folder: str) -> RawFiles:
        """The usual layout of a delivery folder."""
        return cls(f"{folder}/exports", f"{folder}/customers.csv", f"{folder}/mcc_codes.csv", f"{folder}/category_rules.csv")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all text files at ``path``: file, block, line_id, line.

    Within a file, ordering by block (where the task's part of the file starts) and line_id
    gives the lines in their order.  Only a line feed ends a line.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"),
    )


def read_quoted_csv(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Header CSV files with every column as text; an empty field, quoted or not, is NULL.

    Quoted values keep their commas, doubled quotes, line breaks and outer blanks.
    """
    table = (
        spark.read.option("header", True).option("multiLine", True).option("lineSep", line_end)
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8").csv(path)
    )
    return table.select(*[empty_to_null(F.col(f"`{c}`")).alias(c) for c in table.columns])


def profile_table(name: str, table: DataFrame) -> DataFrame:
    """Per column: the table's rows, its non-NULL values and their characters, from one aggregation."""
    totals = table.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.struct(F.count(c).alias("filled"), F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")).alias(f"c{i}")
          for i, c in enumerate(table.columns)],
    )
    columns = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}.filled").alias("filled"), F.col(f"c{i}.characters").alias("characters"))
        for i, c in enumerate(table.columns)
    ])
    return totals.select(F.lit(name).alias("table_name"), "row_count", F.inline(columns)).select(
        "table_name", "column_name", "row_count", "filled", "characters")


def bronze_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table that ``load_bronze_files`` wrote: transactions, rejected_lines, customers, mcc_mapping or category_rules."""
    if name == "transactions":
        return spark.read.parquet(f"{out}/export_lines/status=accepted").select(*TRANSACTION_FIELDS)
    if name == "rejected_lines":
        lines = spark.read.parquet(f"{out}/export_lines").where("status = 'rejected'")
        return lines.select("place.*", "line")
    return spark.read.parquet(f"{out}/{name}")


def load_bronze_files(spark: SparkSession, files: RawFiles, out: str) -> DataFrame:
    """Write the bronze tables of a delivery below ``out`` and return the profile of their columns.

    Export lines are repaired and written in one pass, accepted and rejected ones apart; rejected lines keep their file
    and place.  Repeated rows stay; customer rows without any value go.  Raises ``MissingInputError`` when a file is absent and
    ``ContractError`` when a column is, both before anything is written.  ``bronze_table`` reads the tables.
    """
    missing = [path for path in (files.exports, files.customers, files.codes, files.rules) if not path_exists(spark, path)]
    if missing:
        raise MissingInputError(f"missing files: {', '.join(missing)}")
    tables = {
        "customers": load_customer_file(read_quoted_csv(spark, files.customers), CUSTOMER_FIELDS),
        "mcc_mapping": conform_columns(read_quoted_csv(spark, files.codes), CODE_FIELDS),
        "category_rules": conform_columns(read_quoted_csv(spark, files.rules), RULE_FIELDS),
    }
    lines = read_lines(spark, files.exports).select(F.struct("file", "block", "line_id").alias("place"), "line")
    rejected = F.when(F.col("status") == "rejected", F.col("stripped")).alias("line")
    repaired = repair_export_lines(lines, id_col="place").where("status <> 'blank'")
    repaired.select("place", rejected, *TRANSACTION_FIELDS, "status").write.partitionBy("status").parquet(f"{out}/export_lines")
    for name, table in tables.items():
        table.write.parquet(f"{out}/{name}")
    profile = profile_table("transactions", bronze_table(spark, out, "transactions"))
    for name in tables:
        profile = profile.unionByName(profile_table(name, bronze_table(spark, out, name)))
    return profile
