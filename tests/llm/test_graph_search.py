import numpy as np
import pytest

from shoplytics.llm import graph_search


def table(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)


def brute_force(vectors, queries, k):
    rows = {}
    for query in queries:
        own = vectors[query]
        scores = [
            (-(np.dot(v, own) / (np.linalg.norm(v) * np.linalg.norm(own))), i)
            for i, v in vectors.items()
            if i != query and len(v) == len(own)
        ]
        rows[query] = [(i, -score) for score, i in sorted(scores)[:k]]
    return rows


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 700)
    monkeypatch.setattr(graph_search, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(15, 24))
    vectors = {i: centres[i % 15] + rng.normal(size=24) * rng.choice([0.01, 1.0]) for i in range(2_000)}
    queries = list(range(0, 2_000, 25))
    graphs = graph_search.build_graphs(table(spark, [(i, v.tolist()) for i, v in vectors.items()]))
    assert graphs.select("shard").distinct().count() > 1
    found = graph_search.nearest(graphs, table(spark, [(i, vectors[i].tolist()) for i in queries])).collect()
    expected, same = brute_force(vectors, queries, 5), 0
    for query in queries:
        rows = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert [(-row.score, row.vec_id) for row in rows] == sorted((-row.score, row.vec_id) for row in rows)
        same += len({row.vec_id for row in rows} & {i for i, _ in expected[query]})
        for row in rows:
            a, b = vectors[query], vectors[row.vec_id]
            assert row.score == pytest.approx(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)), abs=1e-14)
    assert same >= 0.95 * 5 * len(queries)


def test_small_odd_tables(spark):
    vectors = {i: np.array([1.0, 2.0, -1.0]) for i in range(40)}
    vectors |= {50: np.array([1e200, 2e200, 0.0]), 51: np.array([1e-200, 0.0, 0.0]), 60: np.array([1.0, 1.0]), 61: np.array([-1.0, 3.0])}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    rows += [(70, None), (71, []), (72, [None, 1.0, 1.0]), (73, [float("nan")] * 3), (74, [float("inf"), 0.0, 0.0]), (75, [0.0] * 3)]
    df = table(spark, rows).selectExpr("*", "'x' AS length", "1 AS shard", "2 AS score")
    found: dict = {}
    for row in sorted(graph_search.nearest(graph_search.build_graphs(df), df).collect()):
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert found.keys() == vectors.keys()
    assert found[3] == [0, 1, 2, 4, 5] and found[39] == [0, 1, 2, 3, 4]
    assert found[50] == [0, 1, 2, 3, 4] and found[51] == [50, 0, 1, 2, 3]
    assert found[60] == [61] and found[61] == [60]


def test_empty_table(spark):
    nothing = table(spark, [(1, [1.0])]).limit(0)
    assert graph_search.nearest(graph_search.build_graphs(nothing), nothing).count() == 0
