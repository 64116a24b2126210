import math
import random
from collections import Counter

import numpy as np
import pytest
from corpora import documents, sentence

from shoplytics.llm import class_model


def corpus(seed, texts=60):
    """Texts in which nouns and verbs alternate, with some rare words."""
    rng = random.Random(seed)
    lines = []
    for _ in range(texts):
        pairs = [(f"noun{rng.randrange(20)}", f"verb{rng.randrange(20)}") for _ in range(rng.randrange(5, 30))]
        lines.append(" ".join(word for pair in pairs for word in pair) + f" rare{rng.randrange(200)}")
    return [*lines, None, "", " \n", "NOUN1 Noun1 ÉA"]


def plain_scores(texts, others, classes, numbered):
    """Scores of ``others`` by counting ``texts`` one token at a time, given each word's class."""
    unseen, limit = class_model.UNSEEN, class_model.LIMIT
    counts = Counter(word for text in texts for word in class_model.split_words(text))
    once = sum(n == 1 for n in counts.values())
    sizes = Counter()
    for word, n in counts.items():
        sizes[classes[word]] += n if n > 1 else 0.5

    def states(word):
        """The states that an occurrence counts for, and by how much."""
        if word is None:
            return {limit: 1}
        return {classes[word]: 1} if counts[word] > 1 else {classes[word]: 0.5, unseen: 0.5}

    pairs, first, second = Counter(), Counter(), Counter()
    for text in texts:
        path = [None, *class_model.split_words(text), None]
        for a, b in zip(path, path[1:]):
            both_rare = None not in (a, b) and a not in numbered and b not in numbered
            if both_rare:
                first.update(states(a))
                second.update(states(b))
            else:
                pairs.update({(p, q): x * y for p, x in states(a).items() for q, y in states(b).items()})
    for p, x in first.items():
        pairs.update({(p, q): x * y / second.total() for q, y in second.items()})
    used = {*sizes, unseen, limit}
    totals = Counter()
    for (p, _), n in pairs.items():
        totals[p] += n
    for text in others:
        words, score = class_model.split_words(text), 0
        path = [limit, *(classes[w] if w in counts else unseen for w in words), limit]
        for p, q in zip(path, path[1:]):
            score += math.log10((pairs[p, q] + 0.5) / (totals[p] + 0.5 * len(used)))
        for word in words:
            score += math.log10(max(0.5 if counts[word] == 1 else counts[word], 1e-9) / sizes[classes[word]]) if word in counts else -math.log10(once)
        yield score


def classes_of(model):
    found = {row.word: row["class"] for row in model.rare.collect()}
    return {bytes(word): own for word, own in found.items()} | {w: int(model.classes[i]) for w, i in model.numbers.items()}


@pytest.mark.parametrize("share,start", [(1e-6, 1_000), (0.01, 15)])
def test_equals_plain_scores(spark, monkeypatch, share, start):
    monkeypatch.setattr(class_model, "FREQUENT_SHARE", share)
    monkeypatch.setattr(class_model, "START_WORDS", start)
    texts, others = corpus(1), [*corpus(2), "unseen words", "rare1 rare2 unseen rare3"]
    counts = Counter(word for text in texts for word in [*class_model.split_words(text), b""])
    total = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    model = class_model.learn(documents(spark, texts))
    classes = classes_of(model)
    # Every word has a class of its own, however rare.
    assert classes.keys() == counts.keys() - {b""} and max(classes.values()) < class_model.CLASSES
    rows = {row.doc_id: row for row in class_model.score(documents(spark, others, word="x", row="y", n="z"), model).collect()}
    base = 0
    for i, (text, score) in enumerate(zip(others, plain_scores(texts, others, classes, model.numbers))):
        words = [*class_model.split_words(text), b""]
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(word in counts for word in words))
        assert rows[i].base_score == pytest.approx(sum(math.log10(counts[word] + 0.5) - total for word in words))
        assert rows[i].score == pytest.approx(score)
        base += rows[i].base_score
    assert sum(row.score for row in rows.values()) > base + 100


def test_probabilities_of_the_next_word_add_up(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_SHARE", 0.01)
    texts = corpus(3)
    model = class_model.learn(documents(spark, texts))
    classes, counts = classes_of(model), Counter(word for text in texts for word in class_model.split_words(text))
    follow = ["noun1", *(f"noun1 {word.decode()}" for word in classes), "noun1 unseen"]
    scores = [row.score for row in sorted(class_model.score(documents(spark, follow), model).collect())]
    # Each text also holds the step to its end, which depends on the class of its last word.
    to_end = 10.0 ** model.transitions[:, class_model.LIMIT]
    first = classes[b"noun1"]
    start = 10 ** scores[0] / to_end[first]
    next_words = [10**score / to_end[own] / start for score, own in zip(scores[1:], [*classes.values(), class_model.UNSEEN])]
    # There are as many unseen words as words that occur once.
    next_words[-1] *= sum(n == 1 for n in counts.values())
    assert sum(next_words) + to_end[first] == pytest.approx(1)


def test_rare_words_join_those_that_they_resemble(spark, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT_SHARE", 0.01)
    monkeypatch.setattr(class_model, "START_WORDS", 20)
    rng = random.Random(7)
    texts = [
        " ".join(w for _ in range(20) for w in (f"noun{rng.randrange(15)}", f"verb{rng.randrange(15)}"))
        + f" seldomnoun{i % 30} verb1 noun2 seldomverb{i % 30} noun4"
        for i in range(200)
    ]
    classes = classes_of(class_model.learn(documents(spark, texts)))
    nouns, verbs = ({classes[b"%s%d" % (kind, i)] for i in range(15)} for kind in (b"noun", b"verb"))
    assert not nouns & verbs
    assert {classes[b"seldomnoun%d" % i] for i in range(30)} <= nouns
    assert {classes[b"seldomverb%d" % i] for i in range(30)} <= verbs


def test_no_exchange_of_one_word_is_better():
    rng = np.random.default_rng(2)
    pairs = rng.integers(0, 4, (14, 14)) * rng.integers(0, 9, (14, 14)).astype(float)

    def likelihood(classes):
        member = np.eye(5)[classes]
        between = member.T @ pairs @ member
        log = class_model.times_log
        return log(between).sum() - log(between.sum(axis=0)).sum() - log(between.sum(axis=1)).sum()

    own = class_model.exchange_classes(pairs, 3)
    best = likelihood(own)
    assert best > likelihood(np.append(np.arange(12) % 3, [3, 4]))
    for word in range(12):
        for other in range(3):
            moved = own.copy()
            moved[word] = other
            assert likelihood(moved) <= best + 1e-6


def test_no_training_text(spark):
    docs = documents(spark, ["some words", None])
    rows = sorted(class_model.score(docs, class_model.learn(docs.limit(0))).collect())
    assert [(row.n_tokens, row.n_known) for row in rows] == [(3, 0), (1, 0)]
    assert rows[1].base_score == pytest.approx(0)
    assert class_model.score(docs.limit(0), class_model.learn(docs)).count() == 0
