import random

import pytest
from corpora import documents, sentence

from shoplytics.llm import contamination
from shoplytics.llm.words import plain_words


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def leaks(text, item):
    """Whether any window of the item lies over equally many words of the text, most of them equal."""
    words, own = plain_words(text), plain_words(item)
    window = min(contamination.WINDOW, len(own))
    if len(own) < 4:
        return bool(own) and words == own
    needed = contamination.EQUAL_SHARE * window if len(own) >= contamination.MIN_WORDS else window
    return any(
        sum(a == b for a, b in zip(words[i : i + window], own[j : j + window])) >= needed
        for i in range(len(words) - window + 1)
        for j in range(len(own) - window + 1)
    )


@pytest.mark.parametrize("block", [contamination.BLOCK_CHARS, 300])
def test_leaks_equal_all_windows(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
    rng = random.Random(8)
    benchmark = [" ".join(sentence(rng, n, 200)) for n in (5, 8, 9, 12, 15, 16, 30, 40, 4, 6, 7, 2, 1)] + [None, ""]
    texts = [None, "", "w1"]
    for item in benchmark[:-2]:
        for replaced in (0, 1, 2, 3, 4, 6):
            words = item.split()
            start = rng.randrange(max(1, len(words) - 20))
            words = words[start : start + rng.choice([15, 20, 40])]
            for place in rng.sample(range(len(words)), min(replaced, len(words))):
                words[place] = "replaced"
            texts.append(", ".join(sentence(rng, 10, 200)) + " " + " ".join(words).upper() + ". " + " ".join(sentence(rng, 9)))
    texts += [benchmark[-4], benchmark[-3], f"{benchmark[-4]} more", f"a {benchmark[-6]}"]
    found = contamination.find_leaks(documents(spark, texts, item_id="clash"), items(spark, benchmark)).collect()
    pairs = {(i, j) for i, text in enumerate(texts) for j, item in enumerate(benchmark) if leaks(text, item)}
    assert len(pairs) > 20
    assert {(row.doc_id, row.item_id) for row in found} == pairs


def test_scripts_without_blanks(spark):
    item = "今天天气很好我们去公园玩吧"
    texts = [f"他说{item[:5]}真{item[6:]}。", "今天我们去公园", "สวัสดีครับ", f"the {item}"]
    found = contamination.find_leaks(documents(spark, texts), items(spark, [item, "สวัสดี"])).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 0), (3, 0), (2, 1)}


def test_clean_documents_stay(spark):
    item = "one two three four five six seven eight nine ten"
    docs = documents(spark, ["a clean text", f"so {item} then", None, ""])
    kept = contamination.decontaminate(docs, items(spark, [item]))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 2, 3]
    assert contamination.decontaminate(docs, items(spark, [item]).limit(0)).count() == 4
    assert contamination.decontaminate(docs.limit(0), items(spark, [item])).count() == 0
