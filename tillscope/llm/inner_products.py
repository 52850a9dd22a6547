"""Exact search for the largest inner products, by ball trees and branch and bound.

Vectors are spread over shards of bounded size, queries over blocks. A task
searches one shard for one block. Balls are visited by the inner product that
they can reach at most, and left out once this is below the query's k-th best.
Each query first searches one shard; the k-th score it finds there is shared
with all others, which can then skip most of their balls.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import keep_table

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF = 256
FOUND = "query_id long, vec_id long, score long"


class Ball:
    """Vectors ``rows`` with their mean and radius; two halves unless it is a leaf."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray):
        own = vectors[rows].astype(np.float64)
        self.rows, self.center = rows, own.mean(0)
        self.radius = float(np.sqrt(((own - self.center) ** 2).sum(1).max()))
        self.halves: list[Ball] = []
        if len(rows) > LEAF and self.radius > 0:
            far = own[((own - self.center) ** 2).sum(1).argmax()]
            across = own @ (own[((own - far) ** 2).sum(1).argmax()] - far)
            order = np.argsort(across, kind="stable")
            self.halves = [Ball(vectors, rows[half]) for half in np.array_split(order, 2)]


class Search:
    """The best ``k`` of a shard for each of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.asking, self.k = ids, asking, k
        # Sums below 2^53 are exact in floating point, which multiplies matrices faster.
        largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (vectors, queries)]
        kind = np.float64 if largest[0] * largest[1] * vectors.shape[1] < 2**53 else np.int64
        self.vectors, self.queries = vectors.astype(kind), queries.astype(kind)
        self.norms = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        self.scores = np.full((len(queries), k), np.iinfo(np.int64).min)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bounds(self, ball: Ball, queries: np.ndarray) -> np.ndarray:
        reach = self.norms[queries] * ball.radius
        middle = self.queries[queries].astype(np.float64) @ ball.center
        return middle + reach + 1e-9 * (np.abs(middle) + reach) + 1e-6

    def visit(self, ball: Ball, queries: np.ndarray, floor: np.ndarray) -> None:
        """Search ``ball`` for those ``queries`` that can find more than ``floor`` or their own k-th score there."""
        queries = queries[self.bounds(ball, queries) >= np.maximum(floor[queries], self.scores[queries, -1])]
        if not len(queries):
            return
        if ball.halves:
            for half in sorted(ball.halves, key=lambda b: -self.bounds(b, queries).mean()):
                self.visit(half, queries, floor)
            return
        scores = (self.queries[queries] @ self.vectors[ball.rows].T).astype(np.int64)
        least = np.maximum(floor[queries], self.scores[queries, -1])
        good = (scores >= least[:, None]) & (self.ids[ball.rows] != self.asking[queries][:, None])
        some = good.any(1)
        scores = np.where(good, scores, np.iinfo(np.int64).min)[some]
        ids = np.where(good[some], self.ids[ball.rows], np.iinfo(np.int64).max)
        scores = np.hstack([self.scores[queries[some]], scores])
        ids = np.hstack([self.found[queries[some]], ids])
        order = np.lexsort((ids, ~scores), axis=1)[:, : self.k]
        self.scores[queries[some]] = np.take_along_axis(scores, order, 1)
        self.found[queries[some]] = np.take_along_axis(ids, order, 1)


def _search(k: int, shards: DataFrame, queries: DataFrame) -> DataFrame:
    """Search each shard for the blocks of queries that are sent to it."""

    def run(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors, asking = np.stack(shard["vector"].to_numpy()), np.stack(block["vector"].to_numpy())
        search = Search(shard["vec_id"].to_numpy(), vectors, block["vec_id"].to_numpy(), asking, k)
        floor = block["floor"].fillna(np.iinfo(np.int64).min).to_numpy(np.int64)
        search.visit(Ball(search.vectors, np.arange(len(vectors))), np.arange(len(block)), floor)
        row, place = np.nonzero(search.found != np.iinfo(np.int64).max)
        return pd.DataFrame(
            {"query_id": search.asking[row], "vec_id": search.found[row, place], "score": search.scores[row, place]}
        )

    keys = ["size", "shard", "block"]
    return shards.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, FOUND)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, the ``k`` other vectors of the largest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers;
    ``is_query`` says which rows ask. Ties go to the smaller vec_id. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Rows whose vec_id
    or vector is null, empty or holds a null take no part; vectors of other
    lengths are not compared. Scores must fit 64 bits.
    """
    valid = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    rows = vectors.select("vec_id", "vector", is_query.alias("asks")).where(valid)
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_shards, n_blocks = -(-count // SHARD_VECTORS) or 1, -(-asking // BLOCK_QUERIES) or 1
    spread = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    rows = rows.select(
        "*", F.size("vector").alias("size"), spread(n_shards, 0).alias("shard"), spread(n_blocks, 1).alias("block")
    )
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    shards = rows.select("vec_id", "vector", "size", "shard", every(n_blocks).alias("block"))
    queries = keep_table(rows.where("asks").select("vec_id", "vector", "size", "shard", "block"), "asking-vectors")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = keep_table(_search(k, shards, queries.withColumn("floor", F.lit(None).cast("long"))), "first-products")
    if n_shards > 1:
        floors = found.groupBy("query_id").agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor")
        ).withColumnRenamed("query_id", "vec_id")
        elsewhere = (
            queries.withColumnRenamed("shard", "own")
            .join(floors, "vec_id", "left")
            .withColumn("shard", every(n_shards))
            .where("shard <> own")
            .drop("own")
        )
        found = found.union(_search(k, shards, elsewhere))
    return (
        found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
