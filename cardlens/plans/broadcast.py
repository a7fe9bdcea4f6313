"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cardlens.config import DEFAULT_SETTINGS, Settings


def bounded_broadcast(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Hint a broadcast only when the table has at most ``broadcast_row_limit`` rows.

    The check counts the lookup table itself (a code list or rule table, not a
    fact) on every call, so a table that has grown is noticed.  Above the limit no
    hint is given and Spark picks a shuffle join from its own statistics.
    """
    limit = settings.broadcast_row_limit
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame (a global aggregate) to every row.

    ``one_row`` must be the result of a global aggregation, which always has
    exactly one row, so the join never multiplies ``df``; it is broadcast.
    """
    return df.join(F.broadcast(one_row), how="cross")
