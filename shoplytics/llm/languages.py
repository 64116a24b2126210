"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams (one to three letters, words
bordered by a blank) of a language in order. A document's own list is compared
with each profile by the out-of-place distance: the sum over its n-grams of how
far their places differ, with a fixed penalty for n-grams the profile lacks.

Profiles are fitted on a bounded sample: at most about ``PROFILE_DOCS``
different texts of each language, chosen by a hash of the text. Copies of a text
count once, so that one in many copies cannot displace others. Documents without
text or letters are ``und`` with score 0. Equal distances go to the language
first in alphabetical order. Rows with a null text or language teach nothing.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import ddl, free_name, map_batches, read_table

PROFILE_DOCS = 2_000
PROFILE_GRAMS = 400
UNDETERMINED = "und"
# Text in a known language scores 0.35 or more, strings of random letters about 0.1.
LEAST_SCORE = 0.2

# N-grams are told apart by a hash of this many bits.
GRAM_BITS = 18
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def letters_only(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with one 0 between words and at both ends."""
    spaced = "".join([c if c.isalpha() else " " for c in text.lower()]) if not text.isascii() else text.lower()
    codes = np.frombuffer(spaced.encode("utf-32-le"), np.uint32)
    codes = np.where((codes >= 97) & (codes <= 122) | (codes > 127), codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    return codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's n-grams and how often each occurs."""
    codes = letters_only(text or "")
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, two, three = (codes * m for m in MULTIPLIERS)
    grams = [one[codes > 0], one[:-1] + two[1:], one[:-2] + two[1:-1] + three[2:]]
    hashed = np.concatenate(grams)
    hashed = (hashed ^ hashed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - GRAM_BITS)
    hashed.sort()
    first = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
    return hashed[first].astype(np.int64), np.diff(np.append(first, len(hashed)))


def top_grams(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_GRAMS) -> np.ndarray:
    """The most frequent n-grams in order, ties by hash."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, docs_per_language: int = PROFILE_DOCS) -> dict[str, list[int]]:
    """Profile of each ``lang`` from a bounded sample of the different values of ``text``."""
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text IS NOT NULL AND lang IS NOT NULL")
    texts = labelled.select("lang", "hash").distinct()
    shares = texts.groupBy("lang").agg((docs_per_language / F.count("*")).alias("share"))
    # One row for each language, so it is small whatever the number of documents.
    sample = labelled.join(F.broadcast(shares), "lang").where(
        F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000
    )
    sample = sample.dropDuplicates(["lang", "hash"])

    def batch(rows: pa.RecordBatch) -> dict:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << GRAM_BITS, np.int64))
        for text, lang in zip(rows.column("text").to_pylist(), rows.column("lang").to_pylist()):
            grams, counts = count_grams(text)
            totals[lang][grams] += counts
        found = [(lang, np.flatnonzero(total), total[total > 0]) for lang, total in totals.items()]
        return {
            "lang": [lang for lang, grams, _ in found for _ in range(len(grams))],
            "gram": np.concatenate([grams for _, grams, _ in found]),
            "n": np.concatenate([counts for _, _, counts in found]),
        }

    counted = map_batches(sample.select("text", "lang"), batch, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(order))
    profiles = ranked.where(F.col("place") <= PROFILE_GRAMS).groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "gram"))).alias("grams"))
    return {row.lang: [gram.gram for gram in row.grams] for row in profiles.collect()}


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, 1 minus the mean distance as a share of its maximum.

    If ``docs`` has a column of such a name, the new one has an underscore behind it.
    """
    languages = sorted(profiles)
    names = free_name(docs, "lang_pred"), free_name(docs, "score")

    def batch(rows: pa.RecordBatch) -> dict:
        places = np.full((len(languages), 1 << GRAM_BITS), -PROFILE_GRAMS, np.int32)
        for row, language in zip(places, languages):
            row[profiles[language]] = np.arange(len(profiles[language]))
        predicted, scores = [], []
        for text in rows.column("text").to_pylist():
            own = top_grams(*count_grams(text))
            if not len(own) or not languages:
                predicted.append(UNDETERMINED)
                scores.append(0.0)
                continue
            at = places[:, own]
            distance = np.where(at < 0, PROFILE_GRAMS, np.abs(at - np.arange(len(own)))).mean(axis=1)
            best = int(distance.argmin())
            predicted.append(languages[best])
            scores.append(1 - float(distance[best]) / PROFILE_GRAMS)
        return dict(zip(rows.schema.names, rows.columns)) | dict(zip(names, (predicted, scores)))

    return map_batches(docs, batch, f"{ddl(docs)}, {names[0]} string, {names[1]} double")


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without those in no language that their own labels teach: no letters, or unlike every profile."""
    found = identify(docs, learn_profiles(docs))
    predicted, score = found.columns[-2:]
    return found.where((F.col(predicted) != UNDETERMINED) & (F.col(score) >= least_score)).select(docs.columns)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    profiles = learn_profiles(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
