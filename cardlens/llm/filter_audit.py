"""How document filters interact: what each one removes in every order, and its fair share of the whole.

Each document is reduced to the set of filters it fails, and each part of the corpus to counts of
these sets.  From them come the removals of all coalitions of filters (32 for five).  A filter's step in
an order is the difference of two coalitions.  Its Shapley value comes from the
kernel-weighted least squares whose solution is bound to the total, solved exactly in fractions.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.plans.workspace import write_and_reload

FILTERS = "ABCDE"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"
AUDIT_TYPE = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_on_text(text: Column) -> Column:
    """Bit set of the failed text filters: A short, B few distinct words, C many capitals, D markup signs."""
    inner = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(inner != "", F.split(inner, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length(text) - F.length(F.translate(text, UPPER_CASE, ""))
    failed = (
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        100 * capitals.cast("long") > 3 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    )
    bits = [F.when(condition, 1 << place).otherwise(0) for place, condition in enumerate(failed)]
    return sum(bits[1:], bits[0])


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bit set), n, good, toxic.

    A part is a language; null counts as an empty one.  The last filter, E, fails texts that a
    document with a smaller id also has, anywhere in the table; a missing id counts as the largest, and rows that share id and
    text do not fail each other.  A document is good or toxic if any of its `labels` says so.  Null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    facts = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_on_text(text).alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"))
    facts = write_and_reload(facts, "filter-facts")
    # Hot texts combine before the shuffle here, and the join below spreads their copies by id.
    earliest = facts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.lit(True).alias("is_first"))
    earliest = earliest.withColumnRenamed("digest", "first_digest")
    same = (facts["digest"] == earliest["first_digest"]) & facts["doc_id"].eqNullSafe(earliest["first_id"])
    judged = facts.join(earliest, same, "left").select(
        "doc_id", "part", (F.col("failed") + F.when(F.col("is_first"), 0).otherwise(16)).alias("failed"))
    return judged.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def coalition_removals(counts: dict[int, int], size: int) -> list[int]:
    """What each coalition of filters removes; coalition and failed filters are bit sets."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << size)]


def _solve(rows: list[list[Fraction]]) -> list[Fraction]:
    """Solution of a regular linear system given as rows with the right side last."""
    rows = [list(row) for row in rows]
    for column in range(len(rows)):
        pivot = next(r for r in range(column, len(rows)) if rows[r][column])
        rows[column], rows[pivot] = rows[pivot], rows[column]
        rows[column] = [x / rows[column][column] for x in rows[column]]
        for r, row in enumerate(rows):
            if r != column and row[column]:
                rows[r] = [x - row[column] * y for x, y in zip(row, rows[column], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removals: list[int], size: int) -> list[Fraction]:
    """Each filter's mean removal over all orders, by constrained least squares over all true coalitions."""
    if size == 1:
        return [Fraction(removals[1])]
    matrix = [[Fraction(0)] * (size + 2) for _ in range(size + 1)]
    for coalition in range(1, (1 << size) - 1):
        members = [i for i in range(size) if coalition >> i & 1]
        weight = Fraction(size - 1, math.comb(size, len(members)) * len(members) * (size - len(members)))
        for i in members:
            for j in members:
                matrix[i][j] += weight
            matrix[i][-1] += weight * removals[coalition]
    for i in range(size):  # the values must add up to what all filters remove
        matrix[i][size] = matrix[size][i] = Fraction(1)
    matrix[size][-1] = Fraction(removals[-1])
    return _solve(matrix)[:size]


def _audit_part(part: str, failed: list[int], tallies: dict[str, list[int]], filters: str) -> Iterator[tuple]:
    size = len(filters)
    counts = dict(zip(failed, tallies["n"], strict=True))
    removals = {name: coalition_removals(dict(zip(failed, tally, strict=True)), size) for name, tally in tallies.items()}
    total, orders = sum(tallies["n"]), math.factorial(size)
    shares = [int(orders * value) for value in shapley_values(removals["n"], size)]
    for order in itertools.permutations(range(size)):
        before = 0
        for step, place in enumerate(order, 1):
            after = before | 1 << place
            lost = {name: removed[after] - removed[before] for name, removed in removals.items()}
            yield (
                part, "".join(filters[i] for i in order), step, total - removals["n"][after], lost["n"],
                removals["n"][1 << place] - lost["n"], counts.get(1 << place, 0), lost["good"], lost["toxic"], shares[place],
            )
            before = after


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the table of `failure_counts`.

    kept and removed tell what the step leaves and takes, redundant what its filter would have taken but an earlier one did,
    unique_fails what only this filter fails.  shapley is the filter's removal summed over all orders.
    A group holds at most one row per set of filters.
    """
    names = [field.split()[0] for field in AUDIT_TYPE.split(", ")]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        tallies = {name: [int(x) for x in rows[name]] for name in ("n", "good", "toxic")}
        return pd.DataFrame(list(_audit_part(rows["part"].iloc[0], [int(x) for x in rows["failed"]], tallies, filters)), columns=names)

    return counts.groupBy("part").applyInPandas(audit, AUDIT_TYPE)
