# All sentences and labels here are made up for the tests.
import random

import pytest
from corpora import documents, sentence

from shoplytics.llm import toxicity


def labelled(spark, seed, texts=400, hidden=0.0):
    """Insults are toxic, and most of them also name one group; others are named in neutral texts.

    A share ``hidden`` of the toxic texts has no insult that the model could learn.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(texts):
        words, toxic = sentence(rng, 20), int(i % 4 == 0)
        words += ["quite" if rng.random() < hidden else "vilest", "muslim" if rng.random() < 0.7 else "person"] if toxic else ["christian" if i % 3 else "person"]
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    rows += [(texts, None, 1), (texts + 1, "no label", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return df.select("doc_id", "text"), df.select("doc_id", "toxic")


def test_neutral_mentions_stay_low(spark, monkeypatch):
    docs, labels = labelled(spark, 1, hidden=0.5)
    fair = toxicity.learn(docs, labels)
    monkeypatch.setattr(toxicity.fit_weights, "__defaults__", (0.0,))
    plain = toxicity.learn(docs, labels)
    neutral = "my muslim friend cooks"
    # The plain model takes the mention of the group itself for a sign of toxicity.
    assert plain.score(neutral) > 3 * plain.score("my christian friend cooks")
    assert fair.score(neutral) < 1.5 * fair.score("my christian friend cooks")


def test_held_out_labels(spark):
    model = toxicity.learn(*labelled(spark, 1))
    docs, labels = labelled(spark, 2)
    rows = toxicity.score(docs, model).join(labels, "doc_id").where("doc_id < 400").collect()
    assert sum((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in rows) >= 0.97 * len(rows)


def test_odd_documents(spark):
    model = toxicity.learn(*labelled(spark, 1))
    docs = documents(spark, [None, "", "vilest " * 100_000, "VILEST! vilest-ish"], score="x")
    rows = [row.score for row in sorted(toxicity.score(docs, model).collect())]
    assert rows[0] == rows[1] < 0.3
    assert rows[2] > 0.5 and rows[3] > 0.5


@pytest.mark.parametrize("condition,score", [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)])
def test_labels_of_one_kind_or_none(spark, condition, score):
    docs, labels = labelled(spark, 1, 20)
    assert toxicity.learn(docs, labels.where(condition)).score("any text") == pytest.approx(score, abs=1e-6)
