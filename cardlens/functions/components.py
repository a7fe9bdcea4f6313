"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.plans.workspace import write_and_reload


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links come with a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node reaches, itself included.

    `links` has two long columns; nulls and links of a node to itself are left out.  The steps go on until
    nothing changes, in a number of rounds that grows with the logarithm of the
    largest component; each round's links are written to the shared checkpoint folder.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = write_and_reload(links.distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if (found.n, found["sum"]) == state or not found.n:
            break
        state = (found.n, found["sum"])
        links = write_and_reload(_small_star(_large_star(links).distinct()).distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
