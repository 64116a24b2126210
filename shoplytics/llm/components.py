"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): every node of ``edges`` (left, right) with the smallest node it can reach.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours, then its smaller ones, to the smallest node it sees. Every
    component becomes a star around its smallest node in a number of rounds
    that grows with the logarithm of the graph's size. Edges with a null end and
    loops between other nodes are ignored; a node only in loops is alone.
    """
    alone = edges.where("left = right").select(F.col("left").alias("node"), F.col("left").alias("component"))
    stars = stored(
        edges.where("left <> right")
        .select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root"))
        .distinct()
    )
    state = fingerprint(stars)
    while state[0]:
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Stored before they join, so a node with very many neighbours can be split between tasks.
        smallest = stored(both.groupBy("node").agg(F.min("root").alias("least")))
        larger = stored(
            both.where("root > node")
            .join(smallest, "node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        smallest = stored(larger.groupBy("node").agg(F.min("root").alias("least")))
        tied = larger.join(smallest, "node").where("root > least").select(F.col("root").alias("node"), "least")
        stars = stored(tied.unionAll(smallest).distinct().withColumnRenamed("least", "root"))
        before, state = state, fingerprint(stars)
        if state == before:
            break
    found = stars.select("node", F.col("root").alias("component"))
    roots = stars.select(F.col("root").alias("node"), F.col("root").alias("component"))
    return found.unionAll(roots).unionAll(alone).groupBy("node").agg(F.min("component").alias("component"))


def fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Number of edges and a sum of their hashes, to tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
