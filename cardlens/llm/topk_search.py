"""Exact top-k search by inner product: columnar branch and bound.

Candidates lie in blocks, one row per dimension.  A query adds up its scores a few dimensions at a time;
what the remaining dimensions can still add is bounded by the remaining norms (Cauchy-Schwarz),
and candidates whose bound falls below the k-th best certain score are compacted away.

Queries and candidates are dealt into a grid of bounded cells, so neither side is
ever held whole; each cell keeps k rows per query, and one ranking merges them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 8
EXACT = 2.0**52  # doubles hold every integer below


def suffix_norms(columns: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from every dimension block on; the last row is 0."""
    squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, max(len(columns), 1), DIMENSION_BLOCK), axis=0)
    left = np.vstack((np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(columns.shape[1])))
    return np.sqrt(left) * (1 + 1e-9)


def search_block(
    query: np.ndarray, query_norms: np.ndarray, own: int, columns: np.ndarray, norms: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best candidates for one query, ties to the smaller id, never `own`."""
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), columns.dtype)
    for block, at in enumerate(range(0, len(columns), DIMENSION_BLOCK)):
        part = columns[at : at + DIMENSION_BLOCK]
        scores = scores + query[at : at + DIMENSION_BLOCK] @ (part if len(alive) == part.shape[1] else part[:, alive])
        slack = query_norms[block + 1] * norms[block + 1][alive] + 1e-6
        if len(alive) > 4 * k:
            certain = scores - slack
            least = np.partition(certain, len(certain) - k)[len(certain) - k]
            kept = scores + slack >= least
            if kept.sum() < 0.8 * len(alive):
                alive, scores = alive[kept], scores[kept]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def search_cell(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray], k: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of each query's k best among one cell's candidates."""
    (query_ids, query_rows), (ids, rows) = queries, candidates
    largest = float(np.abs(query_rows).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
    kind = np.float64 if largest < EXACT else np.int64
    columns = np.ascontiguousarray(rows.T.astype(kind))
    norms, query_norms = suffix_norms(columns), suffix_norms(query_rows.T)
    for place, (own, query) in enumerate(zip(query_ids.tolist(), query_rows.astype(kind), strict=True)):
        found, scores = search_block(query, query_norms[:, place], own, columns, norms, ids, k)
        for vec_id, score in zip(found.tolist(), scores.tolist(), strict=True):
            yield own, vec_id, int(score)


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, query_block: int = 1024, candidate_block: int = 4096
) -> DataFrame:
    """The k candidates with the highest inner product for every query, ties to the smaller id.

    Both frames have vec_id (long) and vector (array<long>, no nulls inside).  Null and empty vectors take no part, vectors
    are compared with those of the same length only, and a query never finds its own vec_id.
    Columns: query_id, rank (from 1), vec_id, score.  Queries without any candidate have no row.
    """
    queries = queries.filter("size(vector) > 0 and vec_id is not null").select("vec_id", "vector", F.size("vector").alias("size"))
    candidates = candidates.filter("size(vector) > 0 and vec_id is not null").select("vec_id", "vector", F.size("vector").alias("size"))
    rows, columns = -(-queries.count() // query_block) or 1, -(-candidates.count() // candidate_block) or 1
    # every query block meets every candidate block once
    query_cells = queries.withColumn("row", F.pmod(F.xxhash64("vec_id"), F.lit(rows))).withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)).cast("array<long>"))
    )
    candidate_cells = candidates.withColumn("column", F.pmod(F.xxhash64("vec_id"), F.lit(columns))).withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)).cast("array<long>"))
    )

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks()
        return ids, np.asarray(values.flatten(), np.int64).reshape(len(ids), -1)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search_cell(matrix(left), matrix(right), k)) if len(left) and len(right) else []
        query_ids, vec_ids, scores = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({
            "query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids, pa.int64()), "score": pa.array(scores, pa.int64()),
        })

    cells = ["size", "row", "column"]
    found = query_cells.groupBy(cells).cogroup(candidate_cells.groupBy(cells)).applyInArrow(run, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
