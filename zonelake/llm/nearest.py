"""Exact top-k search by inner product over KD-trees, one per shard.

Each shard builds a tree by median splits; every node has the tight box of its
vectors. A box bounds the inner product of all it holds with a query, so a
best-first walk may stop at the first box whose bound is below the k-th best
score. Queries first search their own shard; the k-th score found there goes
with them to all other shards and prunes from the start.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonelake.session import stored
from zonelake.sources.tables import read_table

K = 5
SCALE = 256
LEAF_ROWS = 256
#: Rows of a shard, and queries that visit it together.
SHARD_ROWS, QUERY_ROWS = 100_000, 50_000
FOUND = "query_id long, vec_id long, score long"


class KdTree:
    """Median splits along the widest side, with tight bounding boxes."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(ids))
        self.spans: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        low, high = [], []
        todo = [(0, len(ids), -1, 0)]
        while todo:
            start, stop, parent, side = todo.pop()
            node = len(self.spans)
            held = vectors[self.order[start:stop]]
            low.append(held.min(axis=0))
            high.append(held.max(axis=0))
            self.spans.append((start, stop))
            self.children.append(None)
            if parent >= 0:
                pair = self.children[parent] or (-1, -1)
                self.children[parent] = (node, pair[1]) if side == 0 else (pair[0], node)
            widest = int(np.argmax(high[-1] - low[-1]))
            if stop - start > leaf_rows and high[-1][widest] > low[-1][widest]:
                middle = (stop - start) // 2
                self.order[start:stop] = self.order[start:stop][np.argpartition(held[:, widest], middle)]
                todo += [(start, start + middle, node, 0), (start + middle, stop, node, 1)]
        self.low, self.high = np.array(low), np.array(high)
        self.vectors, self.ids = vectors[self.order], ids[self.order]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> list[tuple]:
        """Up to k (query, vector, score) of each query, its own id left out, none below its floor."""
        out = []
        for begin in range(0, len(queries), 256):
            part = queries[begin:begin + 256]
            bounds = np.maximum(part, 0) @ self.high.T + np.minimum(part, 0) @ self.low.T
            for q, bound, own, floor in zip(part, bounds.tolist(), query_ids[begin:begin + 256], floors[begin:begin + 256]):
                scores, ids = np.zeros(0), np.zeros(0, np.int64)
                heap = [(-bound[0], 0)]
                while heap:
                    best, node = heapq.heappop(heap)
                    if -best < floor:
                        break
                    if self.children[node]:
                        for child in self.children[node]:
                            heapq.heappush(heap, (-bound[child], child))
                        continue
                    start, stop = self.spans[node]
                    new = self.vectors[start:stop] @ q
                    near = np.flatnonzero((new >= floor) & (self.ids[start:stop] != own))
                    if len(near):
                        scores = np.concatenate([scores, new[near]])
                        ids = np.concatenate([ids, self.ids[start:stop][near]])
                        top = np.lexsort((ids, -scores))[:k]
                        scores, ids = scores[top], ids[top]
                        if len(top) == k:
                            floor = max(floor, scores[-1])
                out += [(own, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return out


def _search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def run(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(held) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        tree = KdTree(np.stack(held["vector"]).astype(np.float64), held["vec_id"].to_numpy(np.int64))
        found = tree.search(asked["query_id"].to_numpy(np.int64), np.stack(asked["vector"]).astype(np.float64),
                            asked["floor"].fillna(-np.inf).to_numpy(np.float64), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["width", "shard", "turn"]
    queries = queries.toDF(*queries.columns)  # both sides come from the same rows
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(run, FOUND)


def top_k(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best inner products of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    floor(256 x). Rows whose id or vector is null, or whose vector is empty or
    holds a null or non-finite component, take no part. A query meets every row
    of its width but those with its own id; equal scores go to the smaller id.
    Of several query rows with one id, the smallest vector asks.
    """
    x = F.col("embedding")
    usable = (F.col("vec_id").isNotNull() & (F.size(x) > 0)
              & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = stored(vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size(x).alias("width"),
        F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("vector")))
    n = rows.count()
    shards = max(math.ceil(n / SHARD_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(n / 1024)), 1)
    asking = (rows.where(is_query(F.col("vec_id"))).groupBy(F.col("vec_id").alias("query_id"), "width")
              .agg(F.min("vector").alias("vector")))
    turns = max(1, math.ceil(asking.count() / QUERY_ROWS))
    home = F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int")
    asking = asking.withColumn("turn", F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(turns)).cast("int"))
    held = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    near = stored(_search_shards(held, asking.withColumns({"shard": home, "floor": F.lit(None).cast("double")}), k))
    floors = near.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).cast("double").alias("floor"))
    others = (asking.join(floors, "query_id", "left").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where(F.col("shard") != home))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.union(_search_shards(held, others, k)).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def run_top_k_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), lambda i: i % 50 == 0)
