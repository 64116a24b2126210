"""Benchmark decontamination by spaced-seed hashing.

A document leaks a benchmark item if it holds ``WINDOW`` consecutive words of
the item (all its words, if fewer) of which ``EQUAL_SHARE`` are the same, the
others replaced. Words are lower-cased and bordered by white space or ASCII
punctuation; of scripts written without blanks each character is a word.

Fixed masks select some of the words at each position and ignore the others.
Words selected by one mask are hashed; equal hashes in a document and an item
are hits, and the words around each hit are compared to confirm it. The masks
are chosen so that every such window holds a hit, wherever its words differ.

The benchmark is read in blocks of bounded size, each sent to all tasks and
held against all documents. Items of fewer than ``MIN_WORDS`` words are found as a
whole and unchanged only, and those of fewer than ``MIN_PASSAGE``, which turn up in
any text, only in documents that hold nothing else. Items without words are
never found; a null text leaks nothing. Repeated rows count each on its own.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import broadcast_if_small, map_batches, read_table
from shoplytics.llm.words import plain_words

WINDOW = 15
EQUAL_SHARE = 0.8
MIN_WORDS = 8
MIN_PASSAGE = 4
# 1: the word counts, 0: it may differ.
MASKS = ("110111", "11010011", "11100101")
BLOCK_CHARS = 4_000_000

# Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def passage_words(text: str | None) -> list[bytes]:
    """The words of ``text``, with each character of a script without blanks as one."""
    if text and not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return plain_words(text)


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the selected words at each position; words are numbers, 0 for those no item has."""
    places = [place for place, selected in enumerate(mask) if selected == "1"]
    count = len(words) - len(mask) + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    hashed = np.zeros(count, np.uint64)
    known = np.ones(count, bool)
    for place in places:
        word = words[place : place + count]
        hashed = (hashed ^ word) * MULTIPLIER
        hashed ^= hashed >> np.uint64(32)
        known &= word > 0
    # The lowest bit tells whether all selected words are known.
    return hashed << np.uint64(1) | known


class SeedIndex:
    """Benchmark items as one array of numbered words, with their seeds sorted by hash for each mask."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item, passage_words(text)) for item, text in items]
        # By all its words, the places of each item that only a whole document can match.
        self.tiny: dict[tuple[bytes, ...], list[int]] = {}
        for place, (_, words) in enumerate(split):
            if 0 < len(words) < MIN_PASSAGE:
                self.tiny.setdefault(tuple(words), []).append(place)
        self.items = [item for item, _ in split]
        self.vocabulary = {word: n for n, word in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.words = [np.array([self.vocabulary[w] for w in words], np.uint64) for _, words in split]
        self.seeds = []
        # An item too short for the masks is a seed of its own, with all its words.
        short = {"1" * len(words) for words in self.words if MIN_PASSAGE <= len(words) < MIN_WORDS}
        for mask in (*MASKS, *sorted(short)):
            fits = (lambda n: n >= MIN_WORDS) if mask in MASKS else len(mask).__eq__
            hashes = [seed_hashes(words if fits(len(words)) else words[:0], mask) for words in self.words]
            item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
            place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, int)
            joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
            order = np.argsort(joined)
            likely = np.zeros(1 << FILTER_BITS, bool)
            likely[joined >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, joined[order], item[order], place[order], likely))

    def leaks(self, texts: list[str | None]) -> list[tuple[int, int, int]]:
        """(text's place, item's place, most equal words in a window) of every leak."""
        split = [passage_words(text) for text in texts]
        ends = np.cumsum([len(words) for words in split])
        number = self.vocabulary.get
        words = np.fromiter((n for part in split for n in map(number, part, repeat(0))), np.uint64, int(ends[-1]))
        found = set()
        for mask, seeds, items, places, likely in self.seeds:
            hashes = seed_hashes(words, mask)
            at = np.flatnonzero((hashes & np.uint64(1) > 0) & likely[hashes >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(seeds, hashes[at], "left")
            count = np.searchsorted(seeds, hashes[at], "right") - first
            hit = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            found.update(zip(np.searchsorted(ends, at, "right").tolist(), items[hit].tolist(), (at - places[hit]).tolist()))
        best = {(i, item): len(words) for i, words in enumerate(split) for item in self.tiny.get(tuple(words[:MIN_PASSAGE]), ())}
        for text, item, shift in found:
            equal, needed = self.most_equal(words, int(ends[text]) - len(split[text]), int(ends[text]), item, shift)
            if equal >= needed:
                best[text, item] = max(equal, best.get((text, item), 0))
        return [(text, item, equal) for (text, item), equal in sorted(best.items())]

    def most_equal(self, words: np.ndarray, start: int, end: int, item: int, shift: int) -> tuple[int, int]:
        """Most equal words in any window with the item laid at ``shift``, and how many make a leak."""
        own = self.words[item]
        window = min(WINDOW, len(own))
        low, high = max(start, shift), min(end, shift + len(own))
        needed = int(np.ceil(EQUAL_SHARE * window)) if len(own) >= MIN_WORDS else window
        if high - low < window:
            return 0, needed
        equal = np.cumsum(np.append(0, words[low:high] == own[low - shift : high - shift]))
        return int((equal[window:] - equal[:-window]).max()), needed


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, equal_words): each pair of a document and a benchmark item that it leaks."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    context = docs.sparkSession.sparkContext

    def against(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        index = context.broadcast(SeedIndex([(row.item_id, row.text) for row in rows]))

        def batch(rows: pa.RecordBatch) -> dict:
            found = index.value.leaks(rows.column("text").to_pylist())
            ids = rows.column("doc_id").take(pa.array([text for text, _, _ in found], pa.int64()))
            return {
                "doc_id": ids,
                "item_id": [index.value.items[item] for _, item, _ in found],
                "equal_words": [equal for _, _, equal in found],
            }

        return map_batches(docs, batch, "doc_id long, item_id long, equal_words int")

    return reduce(DataFrame.unionAll, map(against, range(blocks)))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that leak a benchmark item."""
    leaking = broadcast_if_small(find_leaks(docs, benchmark).select("doc_id").distinct())
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
