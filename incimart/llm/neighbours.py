"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of the pivots nearest to it. Vectors of one block are posted in a list
per pivot; a query walks the lists of its own nearest pivots, which adds up the footrule distance between the
two orders, and the vectors with the most similar orders are compared exactly. Every query meets every block,
so no vector is left out of the search, and a task holds one block of each side.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import materialize

# Pivots are a hashed sample of the vectors; the order keeps the nearest of them.
PIVOTS = 256
ORDER_LENGTH = 96
BLOCK_ROWS = 8192
# Vectors of a block that are compared exactly: this share, and at least so many.
RERANKED_SHARE = 0.08
RERANKED_ROWS = 200


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each vector's nearest pivots by cosine, nearest first."""
    length = min(ORDER_LENGTH, len(pivots))
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :length]


class PivotLists:
    """Inverted files of one block: for every pivot, the vectors that have it in their order, and its place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        rows, length = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.rows, self.length = rows, length
        self.vector, self.place = by_pivot // length, (by_pivot % length).astype(np.float32)
        self.cuts = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def nearest(self, order: np.ndarray, most: int) -> np.ndarray:
        """The vectors with the smallest footrule distance to ``order``.

        A pivot missing from an order counts as placed after its end. Seen from two orders that share nothing,
        each shared pivot shortens the distance by twice what lies between its later place and the end.
        """
        shorter = np.zeros(self.rows, np.float32)
        for place, pivot in enumerate(order):
            held = slice(self.cuts[pivot], self.cuts[pivot + 1])
            shorter[self.vector[held]] += self.length - np.maximum(place, self.place[held])
        return np.argpartition(-shorter, most - 1)[:most] if most < self.rows else np.arange(self.rows)


def scaled(vectors: list) -> np.ndarray:
    """The vectors as a matrix, each divided by a power of two near its largest component.

    This changes no cosine and no digit of a component, and keeps squares of huge and tiny components in range.
    """
    matrix = np.stack(vectors).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def usable(vector: Column) -> Column:
    """Whether a vector is non-null and non-zero with finite components only."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(numbers, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest vectors.

    Queries are the rows where ``is_query`` holds; candidates are all rows with another id. Ties go to the
    smaller id. Vectors that are null, zero, or hold a null or non-finite component take no part, nor do those
    without an id or of another length than most. Equal vectors share one entry of the index, which keeps the
    ``k + 1`` smallest ids: no query can need more of them.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("v"), is_query.alias("q"))
    rows = materialize(rows.where(F.col("id").isNotNull() & usable(F.col("v"))))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not length:
        return empty
    rows = rows.where(F.size("v") == length["n"])
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    entries = materialize(
        rows.select("v", "id").distinct().withColumn("r", first).where(F.col("r") <= k + 1)
        .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    queries = rows.where("q").select(F.col("id").alias("query_id"), F.col("v").alias("query")).distinct()
    sample = entries.orderBy(F.xxhash64("v"), "v").limit(PIVOTS).select("v").collect()
    pivots = scaled([r["v"] for r in sample])
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    blocks, query_blocks = (max(1, ceil(x.count() / BLOCK_ROWS)) for x in (entries, queries))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = entries.withColumn("block", F.pmod(F.xxhash64("v"), F.lit(blocks)).cast("int")).withColumn("part", every(query_blocks))
    right = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))

    def search(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(some) and len(asked):
            data = scaled(some["v"].to_list())
            norms = np.linalg.norm(data, axis=1)
            lists = PivotLists(pivot_order(data / norms[:, None], pivots), len(pivots))
            most = min(len(data), max(RERANKED_ROWS, ceil(RERANKED_SHARE * len(data))))
            wanted = scaled(asked["query"].to_list())
            lengths = np.linalg.norm(wanted, axis=1)
            for query_id, query, norm, order in zip(
                asked["query_id"], wanted, lengths, pivot_order(wanted / lengths[:, None], pivots), strict=True
            ):
                near = lists.nearest(order, most)
                scores = (data[near] * query).sum(axis=1) / (norms[near] * norm)
                best = np.argsort(-scores, kind="stable")
                # Entries that tie with the last one needed come along; ids decide between them.
                last = scores[best[min(k, len(best) - 1)]]
                ranked = [
                    (-s, i)
                    for s, ids in zip(scores[scores >= last], some["ids"].to_numpy()[near[scores >= last]], strict=True)
                    for i in ids
                    if i != query_id
                ]
                found += [(query_id, i, -s) for s, i in sorted(ranked)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = (
        left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
