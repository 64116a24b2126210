import random
import zlib
from collections import Counter

import pytest
from corpora import documents

from shoplytics.llm import spelling


def edits(word, letters):
    """All words that one edit makes of ``word``."""
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


@pytest.mark.parametrize("letters", ["a", "ab", "abcdefgé"])
def test_near_words_share_a_list(letters):
    rng = random.Random(3)
    grams = ["".join(rng.choices(letters, k=k)) for k in (2, 2, 2, 3, 3, 4) for _ in range(40)]
    frequent = {gram[:k]: rng.randrange(1, 9) for gram in grams for k in range(2, len(gram) + 1)}
    for _ in range(300):
        word = "".join(rng.choices(letters, k=rng.randrange(6, 16)))
        for other in {w for w in edits(word, letters) if len(w) >= 6} - {word}:
            shorter = min(len(word), len(other))
            keys = [set(spelling.list_keys(w, shorter, frequent)) for w in (word, other)]
            assert keys[0] & keys[1], (word, other)


def expected(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    letters = sorted(set("".join(words)))
    near = {word: (set(edits(word, letters)) - {word}) & words.keys() for word in words}
    forms = {}
    for word, n in words.items():
        best = min(near[word], key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 5 * n else None
    rows = []
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, len(near[word]), words.get(forms[word])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("share", [1e-4, 0.01])
def test_equals_brute_force(spark, monkeypatch, share):
    monkeypatch.setattr(spelling, "FREQUENT_SHARE", share)
    rng = random.Random(5)
    base = ["".join(rng.choices(["th", "er", "on", "é", "st", "a"], k=rng.randrange(3, 7))) for _ in range(60)]
    words = [w for word in base for w in (word, *rng.sample(sorted(edits(word, "aeé")), 4))]
    tokens = [word for word in words for _ in range(rng.choice([1, 5, 7, 30, 160, 900]))]
    # A chain of forms, a word of very many letters, and words that end at other characters.
    tokens += ["abcdef"] * 5 + ["abcdeg"] * 25 + ["abcdhg"] * 125 + ["Abcihg"] * 700
    tokens += ["x" * 3_000] * 6 + ["x" * 2_999] * 40 + ["under_scored"] * 6 + ["ŁódźŁódź", "Straßen5straße"] * 8
    rng.shuffle(tokens)
    texts = [" ".join(tokens[i::40]) for i in range(40)] + [None, "", "5 . !"]
    counts = Counter(word for text in texts for word in spelling.latin_words(text))
    found = spelling.group_spellings(spelling.count_words(documents(spark, texts, word="x", n="y"))).collect()
    assert sorted(map(tuple, found), key=str) == expected(counts)
    assert max(row.n_near for row in found) > 2 and any(row.root not in (row.word, row.form) for row in found)


def test_report_misspells_some_words(spark, scratch):
    texts = ["Wonderful wonderful words"] * 900
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for i in range(900):
        checksum = zlib.crc32(f"{i}:wonderful".encode())
        place = checksum % 9
        counts["wonderful" if checksum % 199 else "wonderful"[:place] + "wonderful"[place + 1 :]] += 2
    assert len(counts) > 1
    often = {word: n for word, n in counts.items() if n >= 5}
    found = spelling.spelling_report(spark, scratch).collect()
    assert {row.word: row.n for row in found} == often


def test_empty_table(spark):
    assert spelling.group_spellings(spelling.count_words(documents(spark, ["word"]).limit(0))).collect() == []
