import random

import pytest

from shoplytics.llm import exact_search


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(3)


def expected(vectors, queries, k):
    def whole(vector):
        return [int(exact_search.np.floor(256 * float(exact_search.np.float32(x)))) for x in vector]

    usable = [(i, whole(v)) for i, v in vectors if v and all(x is not None and abs(x) < float("inf") for x in v)]
    rows = []
    for query, own in usable:
        if query in queries:
            scores = [(-sum(a * b for a, b in zip(own, v)), i) for i, v in usable if i != query and len(v) == len(own)]
            rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard,leaf,block", [(8192, 256, 2048), (40, 8, 10)])
def test_equals_brute_force(spark, monkeypatch, shard, leaf, block):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard)
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block)
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(250)]
    # Many equal vectors, and vectors that take no part or are of another length.
    vectors += [(i, [0.5] * 6) for i in range(250, 330)]
    vectors += [(400, None), (401, []), (402, [None] * 6), (403, [float("nan")] * 6), (404, [float("inf")] + [0.0] * 5)]
    vectors += [(500, [1.0, 2.0]), (501, [3.0, -1.0]), (502, [5000.0] * 6), (503, [4500.0] * 6), (504, [6000.0] * 6)]
    # Large numbers that differ by little.
    vectors += [(510 + i, [2.0**20 + i / 4, 2.0**21 + i % 3, -(2.0**20), 1.0, i / 8, 0.0]) for i in range(9)]
    queries = set(range(0, 330, 11)) | {400, 402, 403, 500, 502, 503, 512}
    asked = table(spark, [pair for pair in vectors if pair[0] in queries])
    found = exact_search.nearest(table(spark, vectors), asked, 4).collect()
    assert sorted(map(tuple, found)) == expected(vectors, queries, 4)


def test_shards_in_tasks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", 40)
    rng = random.Random(7)
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(300)]
    queries = set(range(0, 300, 50))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = exact_search.nearest(table(spark, vectors), table(spark, [v for v in vectors if v[0] in queries])).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(map(tuple, found)) == expected(vectors, queries, 5)


def test_tree_of_many_leaves(monkeypatch):
    monkeypatch.setattr(exact_search, "LEAF_ROWS", 4)
    np = exact_search.np
    rng = np.random.default_rng(1)
    points, queries = rng.integers(-50, 50, (500, 3)).astype(float), rng.integers(-50, 50, (20, 3)).astype(float)
    tree = exact_search.KDTree(points, np.arange(500))
    place, ids, scores = tree.search(queries, np.full(20, -1), np.full(20, -np.inf), 3)
    products = queries @ points.T
    for query in range(20):
        best = np.lexsort((np.arange(500), -products[query]))[:3]
        assert ids[place == query].tolist() == best.tolist()
        assert scores[place == query].tolist() == products[query][best].tolist()


def test_empty_table(spark):
    nothing = table(spark, [(1, [1.0])]).limit(0)
    assert exact_search.nearest(nothing, nothing).count() == 0
