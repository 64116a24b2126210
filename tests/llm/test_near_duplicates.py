import random
import re
from itertools import combinations

import pytest
from corpora import documents, sentence
from pyspark.sql import functions as F

from shoplytics.llm import near_duplicates
from shoplytics.llm.components import connected_components


def smallest_reachable(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for left, right in links:
        a, b = sorted((find(left), find(right)))
        root[b] = a
    return {node: find(node) for node in nodes}


def expected(texts):
    sets = []
    for text in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    return sets, smallest_reachable(range(len(sets)), links)


def mutated(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10_000)}"
    return words


@pytest.mark.parametrize("block", [1_000, 7])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "KEY_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "PART_ROWS", block)
    rng = random.Random(11)
    texts = [None, "", " \t\n", "two words", "Two  WORDS", "ÉA two words", "éa two words", "a b c", "a b c"]
    for _ in range(12):
        base = sentence(rng, rng.choice([30, 120, 400]))
        texts += [" ".join(mutated(rng, base, rng.randrange(len(base) // 15))) for _ in range(12)]
    # A group whose members are far from its first document but linked through others.
    chain = sentence(rng, 200)
    for start in range(0, 120, 8):
        texts.append(" ".join(chain[start : start + 80]))
    texts += [texts[-1], texts[20].upper()]
    sets, components = expected(texts)
    rows = near_duplicates.near_duplicates(documents(spark, texts, key="x", cluster="y")).collect()
    assert {row.doc_id: row.component_id for row in rows} == components
    assert {row.doc_id: row.n_shingles for row in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_sets_sent_grow_with_the_size_of_a_group(spark, monkeypatch):
    for name, value in {"KEY_BLOCK": 20, "SET_BLOCK": 10, "PART_ROWS": 25}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    plain, compared = near_duplicates.map_groups, []

    def counting(df, *args):
        compared.append(df.count() if "shingles" in df.columns else 0)
        return plain(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", counting)
    rng = random.Random(12)
    base = sentence(rng, 300)
    # Copies of one text that are linked to it, but hardly ever to each other.
    texts = [" ".join(mutated(rng, base, 7)) for _ in range(400)]
    texts[123] = " ".join(base)
    rows = []
    for size in (200, 400):
        compared.clear()
        found = near_duplicates.near_duplicates(documents(spark, texts[:size])).collect()
        assert {row.doc_id: row.component_id for row in found} == expected(texts[:size])[1]
        rows.append(sum(compared))
    assert rows[1] < 2.5 * rows[0]


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, text, None, None, "other words here", text + " more"])
    docs = docs.unionAll(docs.where("doc_id = 4")).unionAll(docs.where("doc_id < 2").selectExpr("null", "text", "lang", "source", "n_chars"))
    other = docs.where("doc_id = 4").withColumn("text", F.lit("a different text with this id"))
    kept = near_duplicates.deduplicate(docs.unionAll(other))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.where("doc_id IS NOT NULL").collect()) == [0, 2, 3, 4, 4]
    assert kept.where("doc_id IS NULL").count() == 2


def test_random_graphs(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1100)] + [(5000, 5000)]
    nodes = {node for link in links for node in link}
    rows = connected_components(spark.createDataFrame(links, "left long, right long")).collect()
    assert {row.node: row.component for row in rows} == smallest_reachable(nodes, links)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
