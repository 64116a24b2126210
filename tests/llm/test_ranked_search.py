import math
import random
import re
from collections import Counter

import pytest
from corpora import documents, sentence

from shoplytics.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {code: code + 32 for code in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def expected(texts, items, k):
    held = {i: Counter(terms(text)) for i, text in texts if terms(text)}
    total, tokens = len(held), sum(sum(counts.values()) for counts in held.values())
    df = Counter(term for counts in held.values() for term in counts)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 25 + 75 * sum(counts.values()) * total // tokens
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[term] + 1)))
                * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
                for term in terms(text)
            )
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("sizes", [{}, {"TILE_DOCS": 7, "TILE_ITEMS": 2, "TILE_TERMS": 5, "CELL": 9_000, "BLOCK_CHARS": 300}])
def test_equals_plain_scores(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(8)
    texts = [" ".join(sentence(rng, rng.randrange(1, 60), 80)) for _ in range(150)]
    # Copies that tie, texts without terms, other letters, and one very long text.
    texts += [texts[3]] * 20 + [None, "", " .,!", "Érable érable ÀB w1", "w1 " * 50_000, "DEL\x7fete under_score"]
    items = [(i, " ".join(sentence(rng, 12, 90))) for i in range(12)]
    items += [(20, "w1 W1 w1 unseen"), (21, None), (22, "?"), (23, "unseen"), (24, "érable Delete delete ete score"), (25, texts[3])]
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = ranked_search.search(documents(spark, texts, score="x", rank="y"), asked, 5).collect()
    assert sorted(map(tuple, found)) == expected(list(enumerate(texts)), items, 5)


def test_large_weights_are_divided():
    # One term so often that a single column would pass the limit.
    tile = ranked_search.ItemTile([Counter({0: 9_001})], ranked_search.np.array([21_000]))
    assert tile.weights.shape == (1, 43) and tile.weights.max() <= ranked_search.CELL
    rows = ranked_search.pa.RecordBatch.from_pydict({"n": [1], "terms": [b"\0\0\0\0"], "counts": [b"\1\0\0\0"]})
    assert tile.scores(ranked_search.DocumentTile(rows, 1, 1)).tolist() == [[9_001 * 21_000 * (1_000_000_000 // 1800)]]


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).collect() == []
    assert ranked_search.search(docs, items.limit(0)).collect() == []
