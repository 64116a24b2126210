"""Approximate nearest neighbours by cosine, with a navigable graph for each shard.

Vectors are spread over shards of about ``SHARD_ROWS``. A shard's graph has layers:
all vectors are in the lowest one, and one in ``LINKS`` of each layer also in the
next. As vectors are put in from the highest layer down, a layer holds a prefix
of them, and its links are one flat array with a fixed number of places for
each vector. A search starts at the first vector, walks to the nearest one in
each upper layer, and keeps the ``width`` best it meets in the lowest. Steps of
many searches are taken together.

A graph is built once and stored, a row for each vector with its links. All
shards are searched for every query, in blocks of queries, and their results
merged. Scores are computed anew in double precision from the vectors as given.

Equal vectors share one place in a graph. As only the smallest ids among them
can be results, no more than these are kept, so that a vector in very many
copies costs as little as any other.

Vectors that are null or of zero length, or that hold null or non-finite
components, take no part. Vectors are compared with those of the same length
only. Equal scores go to the smaller id; no vector is a result of its own id. An
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import read_table, stored

NEIGHBOURS = 5
SHARD_ROWS = 4096
BLOCK_ROWS = 8192
# Links of a vector in upper layers; twice as many in the lowest.
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
# Vectors put into the graph, or searched for, at once.
STEP = 256

GRAPH = "length int, shard long, node int, ids array<long>, vector array<double>, links array<int>"


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in single precision, to find the way by."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times a power of two each, which changes no cosine, so that squares stay in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def walk(links: np.ndarray, points: np.ndarray, sought: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``sought`` the ``width`` nearest nodes met from ``start`` on, nearest first, and their nearness.

    Missing nodes are -1. The nearest node not yet visited is visited next, until all that are kept have been.
    """
    rows = np.arange(len(sought))
    seen = np.zeros((len(sought), len(points) + 1), bool)
    seen[:, -1] = True  # Where links that are missing, -1, lead.
    seen[rows, start] = True
    found = np.full((len(sought), width), -1)
    near = np.full((len(sought), width), -np.inf, np.float32)
    found[:, 0], near[:, 0] = start, np.einsum("qd,qd->q", points[start], sought)
    to_visit = near.copy()
    while len(rows):
        best = to_visit[rows].argmax(axis=1)
        going = to_visit[rows, best] > -np.inf
        rows, best = rows[going], best[going]
        to_visit[rows, best] = -np.inf
        onward = links[found[rows, best]]
        new = ~seen[rows[:, None], onward]
        seen[rows[:, None], onward] = True
        nearness = np.where(new, np.einsum("qld,qd->ql", points[onward], sought[rows]), -np.inf)
        waiting = np.concatenate([to_visit[rows], nearness], axis=1)
        nodes, nearness = np.concatenate([found[rows], onward], axis=1), np.concatenate([near[rows], nearness], axis=1)
        kept = np.argsort(-nearness, axis=1, kind="stable")[:, :width]
        found[rows], near[rows], to_visit[rows] = (np.take_along_axis(a, kept, axis=1) for a in (nodes, nearness, waiting))
    found[near == -np.inf] = -1
    return found, near


def choose_links(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of each row's ``candidates`` as links of its ``own`` node; -1 stands for none.

    A candidate no further from a chosen one than from the node is left out: the chosen one leads there.
    """
    chosen = np.full((len(own), count), -1)
    for start in range(0, len(own), STEP):
        part = slice(start, start + STEP)
        nodes = candidates[part]
        vectors = points[nodes]
        near = np.where(nodes >= 0, np.einsum("rcd,rd->rc", vectors, points[own[part]]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        nodes, near = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(near, order, axis=1)
        vectors = np.take_along_axis(vectors, order[:, :, None], axis=1)
        between = vectors @ vectors.transpose(0, 2, 1)
        free, taken = near > -np.inf, np.zeros(len(nodes), int)
        for place in range(nodes.shape[1]):
            rows = np.flatnonzero(free[:, place] & (taken < count))
            chosen[start + rows, taken[rows]] = nodes[rows, place]
            taken[rows] += 1
            free[rows] &= between[rows, place] < near[rows]
    return chosen


def connect(points: np.ndarray, links: np.ndarray, nodes: np.ndarray, found: np.ndarray) -> None:
    """Link new ``nodes`` to some of those ``found`` near them, and these back to the new ones."""
    count = links.shape[1]
    links[nodes] = choose_links(points, nodes, found, count)
    origin, target = np.repeat(nodes, count), links[nodes].ravel()
    origin, target = origin[target >= 0], target[target >= 0]
    near = np.einsum("ld,ld->l", points[origin], points[target])
    order = np.lexsort((-near, target))
    origin, target = origin[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    # Of very many new links to one node, the nearest compete with those it has.
    origin, target, place = (column[place < count] for column in (origin, target, place))
    back = np.unique(target)
    candidates = np.full((len(back), 2 * count), -1)
    candidates[:, :count] = links[back]
    candidates[np.searchsorted(back, target), count + place] = origin
    # A node may be on both sides if it came in the same step.
    twice = (candidates[:, count:, None] == candidates[:, None, :count]).any(axis=2)
    candidates[:, count:][twice] = -1
    full = (candidates >= 0).sum(axis=1) > count
    links[back[~full]] = -np.sort(-candidates[~full], axis=1)[:, :count]
    links[back[full]] = choose_links(points, back[full], candidates[full], count)


class LayeredGraph:
    """Links of ``points`` in layers; ``layers[0]`` is the lowest."""

    def __init__(self, points: np.ndarray, layers: list[np.ndarray]):
        self.points, self.layers = points, layers

    @classmethod
    def build(cls, points: np.ndarray) -> LayeredGraph:
        graph = cls(points, [])
        sizes = [len(points)]
        while sizes[-1] > LINKS:
            sizes.append(sizes[-1] // LINKS)
        for level in reversed(range(len(sizes))):
            links = np.full((sizes[level], LINKS * (1 if level else 2)), -1)
            start = 0
            while start < len(links):
                # Growing steps, so that most of the graph is there when a node looks for its neighbours.
                nodes = np.arange(start, min(len(links), start + min(STEP, start + LINKS)))
                others = points[nodes] @ points[nodes].T
                np.fill_diagonal(others, -np.inf)
                found = nodes[np.argsort(-others, axis=1)[:, : min(LINKS, len(nodes) - 1)]]
                if start:
                    first = graph.descend(points[nodes], 0)
                    older, _ = walk(links, points[: len(links)], points[nodes], np.where(first < start, first, 0), BUILD_WIDTH)
                    found = np.concatenate([older, found], axis=1)
                connect(points, links, nodes, found)
                start += len(nodes)
            graph.layers.insert(0, links)
        return graph

    def descend(self, sought: np.ndarray, level: int) -> np.ndarray:
        """The nearest node that each search reaches in the layers from ``level`` on."""
        first = np.zeros(len(sought), int)
        for links in reversed(self.layers[level:]):
            first = walk(links, self.points[: len(links)], sought, first, 1)[0][:, 0]
        return first

    def search(self, sought: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest nodes found for each of ``sought``; -1 stands for none."""
        found = [np.empty((0, width), int)]
        for start in range(0, len(sought), STEP):
            part = sought[start : start + STEP]
            found.append(walk(self.layers[0], self.points, part, self.descend(part, 1), width)[0])
        return np.concatenate(found)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]).to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def build_shard(rows: pa.Table) -> pa.Table:
    """The graph of one shard's different vectors, a row for each."""
    rows = rows.sort_by([("order", "ascending"), ("vec_id", "ascending")])
    order = rows.column("order").to_numpy()
    first = np.flatnonzero(np.append(True, order[1:] != order[:-1]))
    vectors = matrix(rows.column("embedding").take(pa.array(first)))
    layers = LayeredGraph.build(directions(scaled(vectors))).layers
    links = [[part for layer in layers if node < len(layer) for part in layer[node].tolist()] for node in range(len(first))]
    ids = np.split(rows.column("vec_id").to_numpy(), first[1:])
    keys = {name: rows.column(name).take(pa.array(first)) for name in ("length", "shard")}
    columns = keys | {"node": pa.array(range(len(first)), pa.int32()), "ids": pa.array(ids, pa.list_(pa.int64()))}
    return pa.table(columns | {"vector": pa.array(list(vectors)), "links": pa.array(links, pa.list_(pa.int32()))})


def load_graph(nodes: pa.Table) -> LayeredGraph:
    links = nodes.column("links").to_pylist()
    layers, offset = [], 0
    while held := [row for row in links if len(row) > offset]:
        width = LINKS * (1 if layers else 2)
        layers.append(np.array([row[offset : offset + width] for row in held]))
        offset += width
    return LayeredGraph(directions(scaled(matrix(nodes.column("vector")))), layers)


def search_shard(nodes: pa.Table, asked: pa.Table, k: int, width: int) -> pa.Table:
    """(query_id, vec_id, score): the ``k`` nearest that the shard's graph finds for each query."""
    found: list[tuple] = []
    if len(nodes) and len(asked):
        nodes = nodes.sort_by("node")
        vectors, sought = scaled(matrix(nodes.column("vector"))), scaled(matrix(asked.column("sought")))
        lengths, ids = np.linalg.norm(vectors, axis=1), nodes.column("ids").to_pylist()
        near = load_graph(nodes).search(directions(sought), width)
        for query, vector, places in zip(asked.column("query_id").to_pylist(), sought, near):
            places = places[places >= 0]
            scores = (vectors[places] * vector).sum(axis=1) / (lengths[places] * np.linalg.norm(vector))
            own: list[tuple] = []
            for place in np.argsort(-scores, kind="stable"):
                if len(own) >= k and scores[place] < own[k - 1][0]:
                    break
                own += [(float(scores[place]), i) for i in ids[places[place]] if i != query]
            found += [(query, i, score) for score, i in sorted(own, key=lambda pair: (-pair[0], pair[1]))[:k]]
    queries, near_ids, scores = zip(*found) if found else ((), (), ())
    types = pa.int64(), pa.int64(), pa.float64()
    return pa.table([pa.array(c, t) for c, t in zip((queries, near_ids, scores), types)], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding in double precision and its length, of vectors that have a direction."""
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    directed = F.exists("embedding", lambda x: x != 0)
    return vectors.where("vec_id IS NOT NULL").where(finite & directed).withColumn("length", F.size("embedding"))


def build_graphs(vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The stored graphs of ``vectors`` (vec_id, embedding), for searches of up to ``k`` neighbours."""
    vectors = usable(vectors)
    shards = F.lit(1 + vectors.count() // SHARD_ROWS)
    # Two hashes tell vectors apart and give the order in which a shard takes them in.
    digest = F.concat_ws(" ", F.xxhash64("embedding"), F.hash("embedding"))
    copies = Window.partitionBy("length", "order").orderBy("vec_id")
    kept = (
        vectors.withColumn("order", digest)
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .drop("copy")
        .withColumn("shard", F.pmod(F.xxhash64("order"), shards))
    )
    return stored(kept.groupBy("length", "shard").applyInArrow(build_shard, GRAPH))


def nearest(graphs: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, width: int = SEARCH_WIDTH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found in ``graphs`` for each of ``queries`` (vec_id, embedding)."""
    asked = usable(queries)
    blocks = 1 + asked.count() // BLOCK_ROWS
    # A column of its own, as the graphs are on the other side of the search.
    shards = graphs.select("length", F.col("shard").alias("in_shard")).distinct()
    asked = asked.select(
        F.col("vec_id").alias("query_id"),
        F.col("embedding").alias("sought"),
        "length",
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
    ).join(F.broadcast(shards), "length").withColumnRenamed("in_shard", "shard")
    every_block = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    nodes = graphs.withColumn("block", F.explode(every_block))
    keys = ["length", "shard", "block"]

    def search(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        return search_shard(nodes, asked, k, width)

    pairs = nodes.groupBy(keys).cogroup(asked.groupBy(keys))
    found = pairs.applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest found for every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(build_graphs(vectors), vectors.where("vec_id % 50 = 0"))
