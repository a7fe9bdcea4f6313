"""Exact copies of texts by distributed radix partitioning, most significant bytes first.

All documents start in one group.  Every round splits each group by its texts' next bytes: 64 of them,
then 4,096, 65,536 and at last 1,048,576 at a time.  A document alone in its group is done, and so is a group whose texts have
ended, since its members then agree in every byte.  No digest decides on equality; a bit filter over
the groups' keys only spares documents that are surely alone from carrying their text through the shuffle.
Unlike texts part after the first round, so that only copies and near copies are read to the end.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.membership import KeyFilter
from cardlens.plans.workspace import write_and_reload

FIRST_WIDTHS = (64, 1 << 12, 1 << 16)
LAST_WIDTH = 1 << 20
HOT_SHARE = 64  # at most this many groups can hold more than one row in HOT_SHARE
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
KEYS = ["group", "block", "ended"]


def plain_text(text: Column | str) -> Column:
    """The text as it is compared: A to Z in lower case, null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.translate(F.coalesce(text, F.lit("")), UPPER_CASE, UPPER_CASE.lower())


def _may_share(groups: DataFrame) -> Column:
    """Whether a row's key may be one of `groups`; never false for one that is."""
    key = F.xxhash64(*KEYS)
    known = groups.sparkSession.sparkContext.broadcast(KeyFilter.of(groups, key))

    def has(keys: pa.Array) -> pa.Array:
        return pa.array(known.value.has(keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return F.arrow_udf(has, "boolean")(key)


def _split_groups(rows: DataFrame, width: int) -> DataFrame:
    """Rows after one round: keep_id and group_size once they are known, else the new group and the bytes left."""
    cut = rows.select(
        "doc_id", "text_sha256", "rest", "group", F.substring("rest", 1, width).alias("block"), (F.length("rest") <= width).alias("ended"))
    shared = cut.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("size"), F.max("doc_id").alias("top")).filter("size > 1")
    shared = write_and_reload(shared.withColumn("next", F.monotonically_increasing_id()), "radix-groups")
    # Rows of the few hot groups find them in a broadcast of at most HOT_SHARE blocks; in the join with all other
    # groups they are dealt over the tasks, where nothing matches them.
    limit = (shared.agg(F.sum("size")).first()[0] or 0) / HOT_SHARE
    hot = shared.filter(F.col("size") > limit).select(*KEYS, F.struct("size", "top", "next").alias("hot"))
    other = shared.filter(F.col("size") <= limit).select(*KEYS, F.lit(0).alias("deal"), F.struct("size", "top", "next").alias("other"))
    deal = F.when(F.col("hot").isNotNull(), 1 + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 16))).otherwise(0).cast("int")
    cut = cut.withColumn("rest", F.when(_may_share(shared), F.col("rest")))
    found = cut.join(F.broadcast(hot), KEYS, "left").withColumn("deal", deal).join(other, [*KEYS, "deal"], "left")
    found = found.withColumn("found", F.coalesce("hot", "other"))
    done = F.col("found").isNull() | F.col("ended")
    return found.select(
        "doc_id", "text_sha256",
        F.when(done, F.coalesce("found.top", "doc_id")).alias("keep_id"),
        F.when(done, F.coalesce("found.size", F.lit(1))).cast("long").alias("group_size"),
        F.when(~done, F.col("found.next")).alias("group"),
        F.when(~done, F.substring("rest", width + 1, (1 << 31) - 1)).alias("rest"),
    )


def _widths() -> Iterator[int]:
    return itertools.chain(FIRST_WIDTHS, itertools.repeat(LAST_WIDTH))


def mark_copies(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after lower-casing A to Z; a null text is an empty one.  Of equal texts the row with the largest
    doc_id stays.  Rows that repeat both text and largest id are one document delivered again: all are marked as kept.
    A missing id never beats another; where all are missing, keep_id is null and all are kept.
    text_sha256 is the checksum of the compared text and plays no part in the comparison.
    """
    text = plain_text("text")
    rows = documents.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.lit(0).cast("long").alias("group"), text.cast("binary").alias("rest"))
    finished = []
    for width in _widths():
        split = write_and_reload(_split_groups(rows, width), "radix-split")
        finished.append(split.filter("group_size is not null"))
        rows = split.filter("group_size is null")
        if rows.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents without the copies that `mark_copies` rejects; all columns stay as they are."""
    gone = mark_copies(documents).filter("not kept").select(F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text"))
    same = documents["doc_id"].eqNullSafe(gone["gone_id"]) & (F.sha2(plain_text(documents["text"]), 256) == gone["gone_text"])
    return documents.join(gone, same, "left_anti")
