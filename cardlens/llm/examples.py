"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(texts: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, str]]:
    """(label, whole text) for up to `per_label` rows of each label, chosen by a hash of `id`.

    `texts` has the columns id and text, `labels` id and label; rows with a null are left out.
    Of several texts with one id, the first in order is taken.  The bound holds at any input size, so the chosen
    ids can be broadcast and the sample fits on the driver.
    """
    place = F.xxhash64("id", F.lit(7)).bitwiseAND((1 << 30) - 1)
    by_hash = Window.partitionBy("label").orderBy("place", "id")
    chosen = (
        labels.select("id", "label").dropna().distinct()
        .withColumn("place", place)
        .withColumn("rank", F.row_number().over(by_hash))
        .filter(F.col("rank") <= per_label)
    )
    known = texts.select("id", "text").dropna().join(F.broadcast(chosen), "id")
    sample = known.groupBy("label", "rank").agg(F.min("text").alias("text"))
    return [(row.label, row.text) for row in sample.orderBy("label", "rank").collect()]
