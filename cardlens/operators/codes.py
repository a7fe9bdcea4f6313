"""Merchant category code dictionary: counting, label mining, labelling, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings
from cardlens.functions.columns import (
    normalize_punctuation, pad_code, pad_code_keep_long, strip,
)
from cardlens.operators.clean import clean_code_dictionary
from cardlens.plans.broadcast import bounded_broadcast

# Inline entry: four digits, one white-space character, then a label that
# starts with a capital followed by a non-digit and at least one more character.
INLINE_ENTRY = r"^([0-9]{4})\s([A-Z][^0-9].+)$"
BARE_CODE = r"^[0-9]{4}$"


def code_frequency(bronze: DataFrame) -> DataFrame:
    """Rows per stripped, non-empty code text of bronze transactions, most frequent first.

    Runs before padding and before any amount filter; '742' and '0742' differ.
    """
    code = strip("mcc")
    return (
        bronze.select(code.alias("mcc"))
        .where(F.col("mcc").isNotNull() & (F.col("mcc") != ""))
        .groupBy("mcc")
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .orderBy(F.col("txn_count").desc(), F.col("mcc"))
    )


def normalize_code_labels(df: DataFrame, col: str = "label") -> DataFrame:
    """Replace dashes, curly quotes and no-break spaces in a label column."""
    return df.withColumn(col, normalize_punctuation(col))


def extract_code_labels(page_text: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Mine a code-to-label dictionary from extracted code-sheet pages.

    Candidates are ordered by page, then the page's table rows by position,
    then its text lines in order; the first candidate of each code wins.
    Table row: four or more cells, first cell four digits, fourth cell longer
    than three characters.  Text line: an inline ``1234 Label`` entry, or a
    bare code whose previous line starts with a capital (that line is the
    label).
    """
    cell0 = strip(F.try_element_at("cells", F.lit(1)))
    cell3 = strip(normalize_punctuation(F.try_element_at("cells", F.lit(4))))
    from_rows = table_rows.where(
        (F.size("cells") >= 4) & cell0.rlike(BARE_CODE) & (F.length(cell3) > 3)
    ).select(
        "page",
        F.lit(0).alias("kind"),
        F.col("position").cast("long").alias("position"),
        cell0.alias("mcc"),
        cell3.alias("label"),
    )

    lines = page_text.select(
        "page", F.posexplode(F.split(normalize_punctuation("text"), "\n", -1)).alias("position", "raw")
    )
    by_page = Window.partitionBy("page").orderBy("position")
    stripped = strip("raw")
    previous = strip(F.lag("raw").over(by_page))
    inline_code = F.regexp_extract(stripped, INLINE_ENTRY, 1)
    inline_label = strip(F.regexp_extract(stripped, INLINE_ENTRY, 2))
    is_inline = stripped.rlike(INLINE_ENTRY)
    is_bare = stripped.rlike(BARE_CODE) & previous.isNotNull() & previous.rlike("^[A-Z]")
    from_text = (
        lines.select(
            "page",
            F.col("position").cast("long").alias("position"),
            F.when(is_inline, inline_code).when(is_bare, stripped).alias("mcc"),
            F.when(is_inline, inline_label).when(is_bare, previous).alias("label"),
        )
        .where(F.col("mcc").isNotNull())
        .select("page", F.lit(1).alias("kind"), "position", "mcc", "label")
    )
    candidates = from_rows.unionByName(from_text)
    return candidates.groupBy("mcc").agg(
        F.min_by("label", F.struct("page", "kind", "position")).alias("label")
    )


def label_codes(frequency: DataFrame, labels: DataFrame, overrides: DataFrame,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Labelled dictionary: padded code, count and label.

    A code takes its mined label; a manual override for the same padded code
    always replaces it.  Codes are padded to four without truncation; two
    raw codes that pad alike stay two rows.
    """
    padded = frequency.select(pad_code_keep_long("mcc").alias("mcc"), "txn_count")
    mined = labels.select(F.col("mcc"), F.col("label").alias("_mined"))
    manual = overrides.groupBy(pad_code_keep_long("mcc").alias("mcc")).agg(
        F.max_by("label", F.length("mcc")).alias("_override")
    )
    joined = padded.join(bounded_broadcast(mined, settings), "mcc", "left").join(
        bounded_broadcast(manual, settings), "mcc", "left"
    )
    return joined.select(
        "mcc", F.col("txn_count").cast("long").alias("txn_count"),
        F.coalesce("_override", "_mined").alias("label"),
    )


def label_coverage(labeled: DataFrame) -> DataFrame:
    """Unlabelled codes with their volumes; matched and unmatched counts on every row.

    When every code is labelled the result is one row with NULL code and count.
    """
    counts = labeled.agg(
        F.count_if(F.col("label").isNotNull()).alias("matched"),
        F.count_if(F.col("label").isNull()).alias("unmatched"),
    ).withColumn("_k", F.lit(1))
    missing = labeled.where(F.col("label").isNull()).select(
        "mcc", "txn_count", F.lit(1).alias("_k")
    )
    # counts is one row; the left join keeps it when nothing is missing.
    return counts.join(missing, "_k", "left").select("mcc", "txn_count", "matched", "unmatched")


def categorize_codes(dictionary: DataFrame, rules: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each cleaned dictionary code with its rule's category, else the default.

    Both keys are padded to four characters, so rule '742' matches code '0742'.
    Rule codes absent from the dictionary add no rows.
    """
    rule = rules.groupBy(pad_code("mcc").alias("mcc")).agg(
        F.max_by("category", F.length("mcc")).alias("_category")
    )
    return dictionary.join(bounded_broadcast(rule, settings), "mcc", "left").select(
        "mcc", "label", F.coalesce("_category", F.lit(settings.default_category)).alias("category")
    )


def build_category_mart(codes: DataFrame, rules: DataFrame,
                        settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Gold code-category table from the raw dictionary and the rules."""
    return categorize_codes(clean_code_dictionary(codes), rules, settings)


def with_category(tx: DataFrame, mart: DataFrame, missing: str | None,
                  settings: Settings = DEFAULT_SETTINGS, name: str = "category") -> DataFrame:
    """Attach each row's category by its padded code.

    Codes absent from the dictionary, and NULL codes, get ``missing`` (which
    may be None for a NULL category).  The lookup has one row per code, so it
    is broadcast after a size check and the fact table is never shuffled.
    """
    lookup = mart.select("mcc", F.col("category").alias("_cat")).distinct()
    joined = tx.join(bounded_broadcast(lookup, settings), "mcc", "left")
    value = F.col("_cat") if missing is None else F.coalesce("_cat", F.lit(missing))
    return joined.withColumn(name, value).drop("_cat")
