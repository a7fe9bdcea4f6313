"""Pseudonyms for ids: equal for equal ids, different for different ones, and useless without the secret."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F


def pseudonym(value: Column | str, secret: bytes) -> Column:
    """A keyed checksum (HMAC-SHA-256) of each id; NULL stays NULL and empty text empty.

    The secret travels inside the function, never as text of the query plan, so that it shows in no
    plan, log or table.  Each distinct id of a batch is worked out once.
    """

    def mask(ids: pa.Array) -> pa.Array:
        coded = ids.dictionary_encode()
        names = [name and hmac.new(secret, name.encode(), hashlib.sha256).hexdigest()[:40] for name in coded.dictionary.to_pylist()]
        return pc.take(pa.array(names, pa.string()), coded.indices)

    return F.arrow_udf(mask, "string")(value)


def anonymize(table: DataFrame, secret: bytes, ids: tuple[str, ...] = ("customer_id",), removed: tuple[str, ...] = ()) -> DataFrame:
    """The table with pseudonyms in the columns ``ids`` and NULL in the columns ``removed``; all else is unchanged."""
    changed = {c: pseudonym(c, secret) for c in ids} | {c: F.lit(None).cast("string") for c in removed}
    return table.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in table.columns])


def left_over_ids(copies: list[DataFrame], originals: list[DataFrame], column: str = "customer_id") -> int:
    """How many distinct values of ``column`` in the copies are ids of the originals; empty text is no id."""
    def ids(tables: list[DataFrame]) -> DataFrame:
        found = tables[0].select(column)
        for table in tables[1:]:
            found = found.unionByName(table.select(column))
        return found.where(F.col(column) != "").distinct()

    return ids(copies).join(ids(originals), column, "left_semi").count()
