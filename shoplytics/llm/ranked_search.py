"""Ranked lexical search by dense matrix products over tiles of terms and documents.

A document's score for an item is the sum, over the item's terms with repeats,
of the term's weight (rarer terms weigh more) times its impact in the document
(more occurrences raise it less and less, long documents lower it). All of this
is whole numbers, so scores are exact and don't depend on how work is divided.

1. Items are read in blocks of about ``BLOCK_CHARS`` characters, so that the terms
   of a block, its compact vocabulary, can be sent to all tasks.
2. One pass over the texts notes which of these terms each document holds, how
   often, and the document's length; weights follow from the counts of all documents.
3. The item weights of ``TILE_TERMS`` terms at a time are multiplied with the
   impacts of ``TILE_DOCS`` documents. Weights above ``CELL`` are divided over
   several columns, which keeps every product below 2^53, where float64 is
   exact; the tiles' products are added as 64-bit integers.
4. Of each tile's scores an item keeps the ``k`` highest, equal ones by the
   smaller ``doc_id``, first in its task and then over all tasks.

Terms are runs of ASCII letters, digits and any other characters beyond ASCII,
with A-Z in lower case. Null texts and texts without terms are in no count and
no result. An item's rows with the same id and text are one item; rows with the
same id and different texts are put together into one. Repeated document rows
are documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.tables import map_batches, read_table, stored
from shoplytics.llm.words import plain_words

RESULTS = 10
BLOCK_CHARS = 2_000_000
TILE_DOCS = 512
TILE_ITEMS = 64
TILE_TERMS = 2048
# An impact is below 10^6, so TILE_TERMS products with weights up to this stay below 2^53.
CELL = 2**53 // (10**6 * TILE_TERMS)


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): length and known terms of each document that has any term at all."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batch(rows: pa.RecordBatch) -> dict:
        place = known.value
        lengths, terms, counts = [], [], []
        for text in rows.column("text").to_pylist():
            words = plain_words(text)
            found = Counter(map(place.get, words))
            found.pop(None, None)
            lengths.append(len(words))
            terms.append(np.fromiter(found.keys(), np.int32, len(found)).tobytes())
            counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
        return {"doc_id": rows.column("doc_id"), "n": lengths, "terms": terms, "counts": counts}

    return map_batches(docs, batch, "doc_id long, n long, terms binary, counts binary").where("n > 0")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each of the ``terms`` known terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for rows in batches:
            held += np.bincount(np.frombuffer(b"".join(rows.column("terms").to_pylist()), np.int32), minlength=terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], ["term", "df"])

    sums = counted.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    found = sums.toArrow()
    frequencies = np.zeros(terms, np.int64)
    frequencies[found.column("term").to_numpy()] = found.column("df").to_numpy()
    return frequencies


class ItemTile:
    """Weights of a few items for the terms that they hold, in columns of at most ``CELL``."""

    def __init__(self, items: list[Counter], weights: np.ndarray):
        columns, terms = [], []
        for term in sorted(set(chain.from_iterable(items))):
            left = np.array([item[term] for item in items], np.int64) * weights[term]
            while left.any():
                part = np.minimum(left, CELL)
                columns.append(part)
                terms.append(term)
                left = left - part
        self.terms = np.array(terms, np.int64)
        self.weights = np.array(columns, np.float64).reshape(len(columns), len(items)).T

    def scores(self, docs: DocumentTile) -> np.ndarray:
        """Exact scores of each item (rows) for each document (columns)."""
        total = np.zeros((len(self.weights), docs.size), np.int64)
        for start in range(0, len(self.terms), TILE_TERMS):
            tile = slice(start, start + TILE_TERMS)
            total += (self.weights[:, tile] @ docs.impacts(self.terms[tile])).astype(np.int64)
        return total


class DocumentTile:
    """Impacts of the known terms in a few documents, sorted by term."""

    def __init__(self, rows: pa.RecordBatch, docs: int, tokens: int):
        """``docs`` and ``tokens`` count all documents and their terms."""
        held, tf = (np.frombuffer(b"".join(rows.column(name).to_pylist()), np.int32) for name in ("terms", "counts"))
        place = np.repeat(np.arange(rows.num_rows), [len(part) // 4 for part in rows.column("terms").to_pylist()])
        # In Python's integers, as the products may exceed 64 bits in a very large collection.
        m = np.array([25 + 75 * n * docs // tokens for n in rows.column("n").to_pylist()], np.int64)
        tf = tf.astype(np.int64)
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * m[place])
        order = np.argsort(held, kind="stable")
        self.size = rows.num_rows
        self.terms, self.place, self.impact = held[order], place[order], impact[order]

    def impacts(self, terms: np.ndarray) -> np.ndarray:
        """The impact of each of ``terms`` (rows) in each document."""
        first = np.searchsorted(self.terms, terms, "left")
        count = np.searchsorted(self.terms, terms, "right") - first
        entry = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        dense = np.zeros((len(terms), self.size))
        dense[np.repeat(np.arange(len(terms)), count), self.place[entry]] = self.impact[entry]
        return dense


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, equal ones by the smaller id."""
    if len(scores) > k:
        # All that equal the kth highest stay in, so a tie is decided by id alone.
        kept = np.flatnonzero(scores >= max(1, np.partition(scores, -k)[-k]))
    else:
        kept = np.flatnonzero(scores > 0)
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def search_block(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents for each of ``items``, up to ``k`` from each task."""
    vocabulary = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(terms for _, terms in items))))}
    counted = stored(count_terms(docs, vocabulary))
    total, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(counted, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * df + 1))).astype(np.int64)
    numbered = [Counter({vocabulary[term]: n for term, n in terms.items()}) for _, terms in items]
    tiles = [ItemTile(numbered[i : i + TILE_ITEMS], weights) for i in range(0, len(items), TILE_ITEMS)]
    sent = docs.sparkSession.sparkContext.broadcast(([item for item, _ in items], tiles))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, tiles = sent.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in item_ids]
        least = np.ones(len(item_ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                rows = batch.slice(start, TILE_DOCS)
                docs = DocumentTile(rows, total, tokens)
                ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
                scores = np.concatenate([tile.scores(docs) for tile in tiles])
                for item in np.flatnonzero(scores.max(axis=1) >= least):
                    kept = best_of(scores[item], ids, k)
                    both_ids, both = np.append(best[item][0], ids[kept]), np.append(best[item][1], scores[item][kept])
                    order = best_of(both, both_ids, k)
                    best[item] = both_ids[order], both[order]
                    if len(order) == k:
                        least[item] = both[order[-1]]
        found = np.repeat(item_ids, [len(ids) for ids, _ in best])
        columns = [found, *(np.concatenate(column) for column in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS

    def read_block(block: int) -> list[tuple[int, Counter]]:
        terms: dict[int, Counter] = {}
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct()
        for row in rows.collect():
            terms.setdefault(row.item_id, Counter()).update(plain_words(row.text))
        return sorted((item, counts) for item, counts in terms.items() if counts)

    found = [search_block(docs, block, k) for block in map(read_block, range(blocks)) if block]
    if not found:
        return items.selectExpr("item_id", "0 AS rank", "item_id AS doc_id", "item_id AS score").limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
