"""Grouping the spellings of a word with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character makes them
equal. A rare word whose near word is far more frequent is taken for a
misspelling of it.

1. Words are counted over all texts. Grams, short runs of characters inside
   words, are counted over the words. The gram dictionary is pruned by frequency:
   a gram is only made longer while more than ``FREQUENT_SHARE`` of all grams
   equal it, so that lists of words with the same gram stay short.
2. A word is cut into the dictionary's grams: the one that starts at each
   character, unless an earlier one covers it.
3. One edit can change only grams that end within a gram's length of it. The
   largest number of a word's grams that any edit can affect is its bound. Near
   words have all but these in common, so each is listed under its rarest grams
   only, one more than its bound, and still meets every near word in a list.
4. As a single edit lies on one side of a gram, near words also agree in all
   that precedes the gram or in all that follows it. Lists are divided by that
   text. Words that meet in a list are verified by their edit distance.

Grams may be half as long as the word, ``MAX_GRAM`` at most, so that no edit can
affect all of them. As that depends on the word's length, a word is cut once for
near words of its own length or longer and once for shorter ones.

Words are runs of Latin letters (ASCII and U+00C0 to U+00FF) with A-Z in lower
case. Null texts have none. Repeated rows count each; equally frequent near
words are taken in code-point order. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import count_keys, map_batches, read_table, stored

MIN_LENGTH = 6
MIN_COUNT = 5
# A word is a variant of a near one that occurs this many times as often.
TIMES = 5
MIN_GRAM = 2
MAX_GRAM = 5
FREQUENT_SHARE = 1e-4
# Of the document's words one in this many loses a character in the report.
MISSPELT = 199

LATIN_RUN = re.compile("[a-zÀ-ÿ]+")


def latin_words(text: str | None) -> list[str]:
    # On bytes, lower() knows only A-Z.
    return LATIN_RUN.findall((text or "").encode().lower().decode())


def misspell(doc_id: int | None, word: str, start: int) -> str:
    """The word without one character if a checksum of document and word says so; ``start`` is that of the document."""
    checksum = zlib.crc32(word.encode(), start)
    if checksum % MISSPELT:
        return word
    place = checksum % len(word)
    return word[:place] + word[place + 1 :]


def count_words(docs: DataFrame, change: Callable[[int | None, Counter], Counter] | None = None) -> DataFrame:
    """(word, n) of all words of at least ``MIN_LENGTH`` characters that occur ``MIN_COUNT`` times or more.

    ``change`` may replace the counts of each document.
    """

    def update(counts: Counter, rows: pa.RecordBatch) -> None:
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
            own = Counter(latin_words(text))
            for word, n in (change(doc_id, own) if change else own).items():
                if len(word) >= MIN_LENGTH:
                    counts[word] += n

    return count_keys(docs.select("doc_id", "text"), update, "word string").where(F.col("n") >= MIN_COUNT)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that may be made longer, with their number: for each length at most 1 / ``FREQUENT_SHARE``."""

    def update(counts: Counter, rows: pa.RecordBatch) -> None:
        for word in rows.column("word").to_pylist():
            for size in range(MIN_GRAM, MAX_GRAM + 1):
                counts.update(word[start : start + size] for start in range(len(word) - size + 1))

    grams = stored(count_keys(words.select("word"), update, "gram string"))
    size = F.length("gram")
    totals = grams.groupBy(size.alias("size")).agg(F.sum("n").alias("total"))
    often = grams.join(F.broadcast(totals), size == F.col("size")).where(F.col("n") > F.col("total") * FREQUENT_SHARE)
    return {row.gram: row.n for row in often.select("gram", "n").collect()}


def cut(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of each of the word's grams; both rise from gram to gram."""
    grams, covered = [], 0
    for start in range(len(word) - MIN_GRAM + 1):
        end = start + MIN_GRAM
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        if end > covered:
            grams.append((start, end))
            covered = end
    return grams


def most_affected(grams: list[tuple[int, int]], longest: int) -> int:
    """The largest number of the grams that one edit can change: those that end within ``longest`` characters."""
    ends = [end for _, end in grams]
    return max(sum(end < first + longest for end in ends[i : i + longest]) for i, first in enumerate(ends))


def list_keys(word: str, shorter: int, frequent: dict[str, int]) -> list[int]:
    """Keys of the lists that hold the word, for pairs whose shorter word has ``shorter`` characters."""
    longest = min(MAX_GRAM, shorter // 2)
    grams = cut(word, longest, frequent)
    places: dict[str, list[tuple[int, int]]] = {}
    for start, end in grams:
        places.setdefault(word[start:end], []).append((start, end))
    keys, left = [], most_affected(grams, longest)
    for gram in sorted(places, key=lambda gram: (frequent.get(gram, 0), gram)):
        # Of a gram that recurs, an edit behind it leaves the first and one before it the last.
        before, after = word[: places[gram][0][1]], word[places[gram][-1][0] :]
        for side in (f"{shorter} {gram} {before}<", f"{shorter} {gram} >{after}"):
            keys.append(xxhash.xxh3_64_intdigest(side.encode()) - (1 << 63))
        left -= len(places[gram])
        if left < 0:
            break
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): each pair of near words of ``words`` (word, n), in both orders."""
    known = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def batch(rows: pa.RecordBatch) -> dict:
        frequent = known.value
        found: dict[str, list] = {"place": [], "key": [], "longer": []}
        for place, word in enumerate(rows.column("word").to_pylist()):
            for longer in (False, True):
                if len(word) - longer >= MIN_LENGTH:
                    keys = list_keys(word, len(word) - longer, frequent)
                    found["place"] += [place] * len(keys)
                    found["key"] += keys
                    found["longer"] += [longer] * len(keys)
        taken = rows.take(pa.array(found.pop("place"), pa.int64()))
        return found | {"word": taken.column("word"), "n": taken.column("n")}

    listed = map_batches(words, batch, "key long, longer boolean, word string, n long")
    first = listed.where("NOT longer").drop("longer")
    second = listed.withColumnsRenamed({"word": "near", "n": "near_n"})
    met = first.join(second, "key").where("(longer OR word < near) AND levenshtein(word, near, 1) = 1")
    pairs = stored(met.select("word", "n", "near", "near_n").distinct())
    return pairs.unionAll(pairs.select("near", "near_n", "word", "n"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each ``word`` ends that follows its ``form`` and those of the words after it.

    Each round doubles the steps taken. Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def group_spellings(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each of ``words`` (word, n).

    ``form`` is the most frequent near word if it occurs ``TIMES`` times as often,
    ``root`` the word reached by following forms, ``n_near`` the number of near words.
    """
    words = stored(words)
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    often = -F.col("best.n") >= TIMES * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(often, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_report(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents, some of which are misspelt first."""

    def misspelt(doc_id: int | None, counts: Counter) -> Counter:
        start = zlib.crc32(f"{doc_id}:".encode())
        changed: Counter = Counter()
        for word, n in counts.items():
            changed[misspell(doc_id, word, start)] += n
        return changed

    return group_spellings(count_words(read_table(spark, folder, "documents"), misspelt))
