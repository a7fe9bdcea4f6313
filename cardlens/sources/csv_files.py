"""CSV scans and the CSV sink used for report extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, types as T


def read_csv_strings(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Header CSV scan with every column a string.

    An empty field is NULL; the text ``NA`` stays text.  Doubled quotes inside
    quoted fields are understood.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", None)
        .option("enforceSchema", True)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed CSV scan for rule tables and extracts; quoted fields may hold commas."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header and minimal quoting; blanks are kept as written.

    ``single_file`` coalesces to one part file; use it only for small report
    extracts, never for fact-sized outputs.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
