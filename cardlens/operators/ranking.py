"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cardlens.plans.workspace import write_and_reload

ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in its lower bits


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the place (from 1, no gaps) of every row in the given order, which must leave no ties between unlike rows.

    Rows are dealt into sorted ranges and numbered there; each range then starts where
    the ones before it end.  Only one count per range is ever brought together.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    numbered = write_and_reload(sorted_rows, "ranked")  # ranges are sampled, so they must not be drawn twice
    part = F.shiftright("_at", ROW_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    placed = numbered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    rank = F.col("_start") + F.col("_at").bitwiseAND((1 << ROW_BITS) - 1) + 1
    return placed.withColumn(name, rank.cast("long")).select(*df.columns, name)


def quarter_limits(ranked: DataFrame, value: str, rank: str = "rank", parts: int = 4) -> list[float]:
    """The values that part a ranked column into `parts` equal shares of its rows.

    A value lies in share 1 + (number of limits below it), which equals 1 + floor(parts x rows with less / all rows).
    """
    rows = ranked.count()
    places = [-(-share * rows // parts) for share in range(1, parts)]
    found = {r[0]: r[1] for r in ranked.where(F.col(rank).isin(places)).select(rank, value).collect()}
    return [found[place] for place in places if place in found]
