"""Exact top-k search by inner product with a KD-tree for each shard.

Vectors are spread over shards of bounded size and queries over blocks, and
each pair of a shard and a block is one task's group. A task builds the shard's
tree: median splits along the widest dimension, and for each node the tightest
box around its points. It then visits nodes best first, by the highest inner
product that a box allows for any query of the block; queries whose kth best
score is already beyond a box's bound leave it out.

Each block first searches one shard, its home. The kth scores found there go
with the queries to all other shards, which return only what can still matter.

Components are scaled and rounded down to integers, so scores are exact: in
double precision while that holds them, else in 64-bit integers. Scores beyond
64 bits count as the largest or smallest of these. Vectors that are null or hold
null or non-finite components take no part; vectors are compared with those of
the same length. Equal scores go to the smaller id. Rows that repeat an id count
each, but none is a result of its own id.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import read_table, stored

SCALE = 256
NEIGHBOURS = 5
SHARD_ROWS = 8192
BLOCK_ROWS = 8192
LEAF_ROWS = 256
DOUBLE_EXACT = float(1 << 53)
LARGEST = (1 << 63) - 1


def products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The exact inner product of each query with each point, as 64-bit integers."""
    rounded = queries @ points.T
    if np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1] < DOUBLE_EXACT:
        return rounded.astype(np.int64)
    # Sums of 64-bit integers may pass the limit on the way, as long as the result is within it.
    whole = np.clip(queries, -LARGEST / 2, LARGEST / 2).astype(np.int64) @ np.clip(points, -LARGEST / 2, LARGEST / 2).astype(np.int64).T
    return np.where(rounded >= LARGEST, LARGEST, np.where(rounded <= -LARGEST, -LARGEST, whole))


@dataclass
class Node:
    """Rows ``start`` to ``end`` of the tree's order, inside the box from ``low`` to ``high``."""

    start: int
    end: int
    low: np.ndarray
    high: np.ndarray
    halves: tuple[int, int] | None = None


class KDTree:
    def __init__(self, points: np.ndarray, ids: np.ndarray):
        order = np.arange(len(ids))
        self.nodes: list[Node] = []

        def build(start: int, end: int) -> int:
            rows = points[order[start:end]]
            node = Node(start, end, rows.min(axis=0), rows.max(axis=0))
            self.nodes.append(node)
            place = len(self.nodes) - 1
            if end - start > LEAF_ROWS and (node.high > node.low).any():
                widest = int((node.high - node.low).argmax())
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(rows[:, widest], middle)]
                node.halves = build(start, start + middle), build(start + middle, end)
            return place

        build(0, len(ids))
        self.points, self.ids = points[order], ids[order]

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query's place, id, score) of the k best of each query that score at least ``floor``."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        kth = floor.copy()

        def bound(place: int, rows: np.ndarray) -> np.ndarray:
            node = self.nodes[place]
            # A little more than the sum, for what it loses by rounding.
            rounding = 1e-12 * ((up[rows] - down[rows]) @ np.maximum(-node.low, node.high).clip(0))
            return up[rows] @ node.high + down[rows] @ node.low + rounding

        everyone = np.arange(len(queries))
        limits = bound(0, everyone)
        heap = [(-limits.max(), 0, everyone, limits)]
        while heap:
            _, place, rows, limits = heapq.heappop(heap)
            rows = rows[limits >= kth[rows]]
            if not len(rows):
                continue
            node = self.nodes[place]
            if node.halves:
                for half in node.halves:
                    limits = bound(half, rows)
                    heapq.heappush(heap, (-limits.max(), half, rows, limits))
                continue
            scores = products(queries[rows], self.points[node.start : node.end])
            ids = self.ids[node.start : node.end]
            query, point = np.nonzero((scores >= kth[rows, None]) & (ids != own[rows, None]))
            found = rows[query], ids[point], scores[query, point]
            merged = [np.concatenate(pair) for pair in zip(best, found)]
            order = np.lexsort((merged[1], -merged[2], merged[0]))
            query = merged[0][order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = tuple(column[order][place < k] for column in merged)
            full = order[place == k - 1]
            kth[merged[0][full]] = np.maximum(kth[merged[0][full]], merged[2][full])
        return best


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of scaled whole numbers."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in vectors.chunks]).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * flat.astype(np.float64)).reshape(len(vectors), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` for each of ``queries``.

    Both have columns vec_id and embedding.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where("size(embedding) > 0").where(finite)
    queries = queries.where("size(embedding) > 0").where(finite)
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // BLOCK_ROWS
    length = F.size("embedding").alias("length")
    # An integer like the queries' shard: Spark deals equal keys of different types to different tasks.
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard")
    points = vectors.select("vec_id", "embedding", length, shard)
    asked = queries.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("sought"), length, F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block")
    )
    home = F.pmod(F.col("block"), F.lit(shards))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    tasks = ["length", "shard", "block"]

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if len(points) and len(asked):
            tree = KDTree(matrix(points.column("embedding")), points.column("vec_id").to_numpy())
            own = asked.column("query_id").to_numpy()
            place, ids, scores = tree.search(matrix(asked.column("sought")), own, asked.column("floor").to_numpy(), k)
            found = [own[place], ids, scores]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    def run(points: DataFrame, asked: DataFrame) -> DataFrame:
        pair = points.groupBy(tasks).cogroup(asked.groupBy(tasks))
        return pair.applyInArrow(search, "query_id long, vec_id long, score long")

    pairs = points.withColumn("block", every_block)
    at_home = stored(
        run(pairs.where(F.col("shard") == home), asked.withColumns({"shard": home, "floor": F.lit(float("-inf"))}))
    )
    kth = at_home.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(float("-inf")).alias("floor")
    )
    elsewhere = asked.join(kth, "query_id", "left").fillna(float("-inf"), ["floor"]).withColumn("shard", every_shard)
    others = run(pairs.where(F.col("shard") != home), elsewhere.where(F.col("shard") != home))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = at_home.unionAll(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").cast("long"), "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
