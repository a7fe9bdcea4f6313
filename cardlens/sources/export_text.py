"""Repair raw export lines into 14-field bronze transaction rows.

Export files are written without quoting, so an address or merchant name
that holds a comma splits into extra pieces.  The repair uses the merchant
category code as an anchor: the last ten pieces are always the trailing
fields, and the first 3-4 digit piece at positions 2 to 6 is the code.  The
whole repair is a chain of array expressions on each line, so it runs as a
narrow map over the text with no UDF and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from cardlens.plans.broadcast import with_one_row
from cardlens.functions.columns import empty_to_null, round_half_away, strip
from cardlens.sources.schemas import TRANSACTION_FIELDS

TAIL_FIELDS = 10
FIRST_ANCHOR, LAST_ANCHOR = 2, 6  # 0-based positions searched for the code
REJECT_PREVIEW_CHARS = 120


def _anchor(pieces: Column, n: Column) -> Column:
    """0-based position of the code piece among the head pieces, or NULL."""
    last_head = n - F.lit(TAIL_FIELDS + 1)  # 0-based index of the last head piece
    candidates = F.when(
        last_head >= F.lit(FIRST_ANCHOR),
        F.sequence(F.lit(FIRST_ANCHOR), F.least(F.lit(LAST_ANCHOR), last_head)),
    )
    anchors = F.filter(
        candidates, lambda i: strip(F.try_element_at(pieces, i + 1)).rlike(r"^[0-9]{3,4}$")
    )
    return F.try_element_at(anchors, F.lit(1))


def _repaired_fields(pieces: Column, n: Column, anchor: Column) -> list[Column]:
    """The 14 fields of a line whose code sits at 0-based position ``anchor``."""
    head_len = n - F.lit(TAIL_FIELDS)
    address = F.array_join(F.slice(pieces, F.lit(1), anchor - 1), ",")
    city_state = strip(F.try_element_at(pieces, anchor))
    mcc = strip(F.try_element_at(pieces, anchor + 1))
    merchant = F.array_join(
        F.slice(pieces, anchor + 2, F.greatest(head_len - anchor - 1, F.lit(0))), ","
    )
    tail = [F.try_element_at(pieces, head_len + F.lit(i + 1)) for i in range(TAIL_FIELDS)]
    return [address, city_state, mcc, merchant, *tail]


def repair_export_lines(
    lines: DataFrame, line_col: str = "line", id_col: str = "line_id"
) -> DataFrame:
    """Classify and repair every line.

    Returns one row per input line with ``id_col``, ``stripped`` (the line
    without outer white space), ``status`` ('accepted', 'rejected' or
    'blank') and the 14 transaction fields (NULL unless accepted; an empty
    field becomes NULL).  Exactly 14 pieces pass unchanged, header lines too.
    The split and the anchor are computed once per line in their own
    projections, so the 14 field expressions only index into them.
    """
    staged = (
        lines.select(F.col(id_col), strip(F.col(line_col)).alias("stripped"))
        .withColumn("_pieces", F.split(F.col("stripped"), ",", -1))
        .withColumn("_n", F.size("_pieces"))
    )
    pieces, n = F.col("_pieces"), F.col("_n")
    exact = n == F.lit(len(TRANSACTION_FIELDS))
    anchored = staged.withColumn("_anchor", F.when(~exact, _anchor(pieces, n)))
    status = (
        F.when(F.col("stripped") == "", F.lit("blank"))
        .when(exact, F.lit("accepted"))
        .when(F.col("_anchor").isNotNull(), F.lit("accepted"))
        .otherwise(F.lit("rejected"))
    )
    classified = anchored.withColumn("status", status)
    accepted = F.col("status") == F.lit("accepted")
    repaired = _repaired_fields(pieces, n, F.col("_anchor"))
    fields = [
        F.when(accepted, empty_to_null(
            F.when(exact, F.try_element_at(pieces, F.lit(i + 1))).otherwise(rep)
        )).alias(name)
        for i, (name, rep) in enumerate(zip(TRANSACTION_FIELDS, repaired))
    ]
    return classified.select(F.col(id_col), "stripped", "status", *fields)


def ingest_export_lines(
    lines: DataFrame, line_col: str = "line", id_col: str = "line_id"
) -> tuple[DataFrame, DataFrame]:
    """Accepted bronze rows (``id_col`` + 14 fields) and rejected lines.

    Rejected lines keep their id and stripped text as a side output.
    """
    classified = repair_export_lines(lines, line_col, id_col)
    accepted = classified.where(F.col("status") == "accepted").select(id_col, *TRANSACTION_FIELDS)
    rejected = classified.where(F.col("status") == "rejected").select(
        id_col, F.col("stripped").alias("line")
    )
    return accepted, rejected


def parse_report(lines: DataFrame, line_col: str = "line", id_col: str = "line_id",
                 preview: int = 10) -> DataFrame:
    """One-row summary of an ingest run.

    parsed and failed count accepted and rejected lines (blank lines count as
    neither); failure_pct is failed / (parsed + failed) * 100 to 4 decimals;
    first_rejects holds the rejected lines with the smallest ids, cut to 120
    characters, and first_reject_ids their ids.
    """
    return summarize_repair(repair_export_lines(lines, line_col, id_col), id_col, preview)


def summarize_repair(classified: DataFrame, id_col: str = "line_id", preview: int = 10) -> DataFrame:
    """The one-row parse report of already classified lines (see ``parse_report``)."""
    classified = classified.select(id_col, "stripped", "status")
    counts = classified.agg(
        F.count_if(F.col("status") == "accepted").alias("parsed"),
        F.count_if(F.col("status") == "rejected").alias("failed"),
    )
    # Top-k by id is a bounded TakeOrderedAndProject; the collected list holds
    # at most `preview` lines.
    first = (
        classified.where(F.col("status") == "rejected")
        .orderBy(F.col(id_col))
        .limit(preview)
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col(id_col).alias("id"),
            F.substring("stripped", 1, REJECT_PREVIEW_CHARS).alias("text"),
        ))).alias("_rejects"))
    )
    total = F.col("parsed") + F.col("failed")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_away(F.col("failed").cast("double") / total.cast("double") * F.lit(100.0), 4)
    )
    return with_one_row(counts, first).select(
        "parsed",
        "failed",
        pct.alias("failure_pct"),
        F.transform("_rejects", lambda r: r["text"]).cast("array<string>").alias("first_rejects"),
        F.transform("_rejects", lambda r: r["id"]).cast("array<bigint>").alias("first_reject_ids"),
    )
