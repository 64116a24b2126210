"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

Each document is the set of its five-word shingles; two documents are linked if
their sets' Jaccard similarity is at least ``SIMILARITY``. The search goes from
cheap and wide to exact:

1. A signature of ``SYMBOLS`` values of 16 bits is drawn from each set. Equal
   sets are collapsed to their smallest document first.
2. Signatures are cut into chunks of ``CHUNK`` symbols. By the pigeonhole
   principle two signatures that differ in at most ``MAX_DISTANCE`` symbols have
   a chunk that differs in at most one, so each chunk is indexed once for each
   symbol left out. Documents that share an index key are compared by their
   whole signatures, and those within the distance are joined into clusters.
3. Inside each cluster the full shingle sets are compared, which alone decides
   on links. Components of these links are the groups of near duplicates.

Index keys that very many documents share are compared as pairs of blocks. So
would be a large cluster, but its shingle sets are long. So its members are
first compared with ``PIVOTS`` central ones, those that share index keys with most
others. Members that these tie together need not be compared with each other any
more; only the others are, block by block, with all. For many near copies of one
text the shingle sets sent to tasks so grow with their number.

At the similarity threshold about 1.5 links in 100,000 have signatures further
apart than ``MAX_DISTANCE``; above it the share falls quickly.

Documents without words have no shingles and are linked with nothing. Rows with
a null ``doc_id`` are kept, in no component. Rows that repeat a ``doc_id`` are
one document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.components import connected_components
from shoplytics.llm.tables import broadcast_if_small, map_batches, map_groups, read_table, stored

WORDS = 5
SIMILARITY = 75  # percent
SYMBOLS = 64
CHUNK = 4
# With an error in every chunk but one, and two errors in none, chunks still match.
MAX_DISTANCE = 2 * (SYMBOLS // CHUNK) - 1

KEY_BLOCK = 1024
SET_BLOCK = 100
PIVOTS = 4
# Members that one task compares with the pivots.
PART_ROWS = 1000
COLUMNS = 8192

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
DRAWS = np.random.default_rng(5).integers(0, 1 << 63, SYMBOLS, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; all words as one if there are fewer than five."""
    # On bytes, lower() and split() know only A-Z and ASCII white space.
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(WORDS, len(words))
    count = len(words) - width + 1
    joined = np.full(count, width, np.uint64)
    for place in range(width):
        joined = (joined ^ hashes[place : place + count]) * MULTIPLIER
        joined ^= joined >> np.uint64(32)
    return np.unique(joined)


def signature(shingled: np.ndarray) -> np.ndarray:
    """MinHash symbols: for each of ``SYMBOLS`` hash functions 16 bits that depend on the smallest value."""
    lowest = np.full(SYMBOLS, np.uint64(0xFFFFFFFFFFFFFFFF))
    for start in range(0, len(shingled), COLUMNS):
        lowest = np.minimum(lowest, (shingled[start : start + COLUMNS] * DRAWS).min(axis=1))
    return (lowest * MULTIPLIER >> np.uint64(48)).astype(np.uint16)


def sketch(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, signature) of each row; digest identifies the shingle set."""

    def batch(rows: pa.RecordBatch) -> dict:
        sets = [shingles(text) for text in rows.column("text").to_pylist()]
        return {
            "doc_id": rows.column("doc_id"),
            "n_shingles": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
            "signature": [signature(s).tobytes() if len(s) else None for s in sets],
        }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        batch,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def index_keys(signatures: DataFrame) -> DataFrame:
    """(key, doc_id): each chunk of each signature with each of its symbols left out."""

    def batch(rows: pa.RecordBatch) -> dict:
        symbols = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16)
        chunks = symbols.reshape(rows.num_rows, -1, CHUNK).astype(np.int64)
        keys = []
        for left_out in range(CHUNK):
            key = np.arange(chunks.shape[1]) * CHUNK + left_out
            for place in range(CHUNK):
                if place != left_out:
                    key = key << 16 | chunks[:, :, place]
            keys.append(key)
        ids = np.repeat(rows.column("doc_id").to_numpy(), SYMBOLS)
        return {"key": np.stack(keys, axis=2).ravel(), "doc_id": ids}

    return map_batches(signatures, batch, "key long, doc_id long")


def in_blocks(df: DataFrame, group: str, size: str, block: int) -> DataFrame:
    """Each row once for every pair of blocks it belongs to (``first``, ``second``), for groups of ``size`` rows."""
    blocks = F.ceil(F.col(size) / block).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return df.withColumns({"own": own, "other": other}).withColumns(
        {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
    ).drop("own", "other", size)


def spanning_links(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Ties each document to the smallest that it reaches; ``near(i, rest)`` tells which of ``rest`` are linked to i."""
    links = []
    rest = np.argsort(ids, kind="stable")
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            linked = near(reached.pop(), rest)
            found = rest[linked]
            links += [(int(ids[root]), int(ids[i])) for i in found]
            reached += found.tolist()
            rest = rest[~linked]
    return links


def close_signatures(rows: pa.Table) -> list[tuple[int, int]]:
    symbols = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16).reshape(rows.num_rows, -1)
    return spanning_links(
        rows.column("doc_id").to_numpy(), lambda i, rest: (symbols[rest] != symbols[i]).sum(axis=1) <= MAX_DISTANCE
    )


def similar_sets(rows: pa.Table) -> list[tuple[int, int]]:
    """Links between documents whose full shingle sets are similar enough."""
    ids = rows.column("doc_id").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Shingles of one document alone are in no intersection; the others are numbered anew.
    number = np.cumsum(count > 1) - 1
    row, column = row[count[column] > 1], number[column[count[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(number[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        shared += holds @ holds.T
    linked = 100 * shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
    return spanning_links(ids, lambda i, rest: linked[i, rest])


def similar_to(pivot: bytes, others: list[bytes]) -> np.ndarray:
    """Which of ``others`` have a shingle set similar to that of ``pivot``."""
    own, held = np.frombuffer(pivot, np.uint64), np.frombuffer(b"".join(others), np.uint64)
    sizes = np.array([len(other) // 8 for other in others])
    place = np.minimum(np.searchsorted(own, held), len(own) - 1)
    shared = np.add.reduceat(own[place] == held, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= SIMILARITY * (sizes + len(own) - shared)


def cluster_links(members: DataFrame, load_sets: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(left, right): links by which all similar documents of a cluster are connected.

    ``members`` has cluster, size, doc_id and weight; ``load_sets`` adds their ``shingles``.
    """
    pair, columns = "left long, right long", ["cluster", "doc_id", "shingles"]
    small = load_sets(members.where(F.col("size") <= SET_BLOCK)).select(columns)
    links = map_groups(small, ["cluster"], similar_sets, pair)
    many = members.where(F.col("size") > SET_BLOCK)
    if many.isEmpty():
        return links
    large = stored(load_sets(many))

    def compare(rows: pa.Table) -> list[tuple]:
        pivot, ids = rows.column("pivot").to_numpy(), rows.column("doc_id").to_numpy()
        held, members = rows.column("shingles"), np.flatnonzero(pivot < 0)
        others, found = held.take(pa.array(members)).to_pylist(), []
        for place in np.flatnonzero(pivot >= 0) if others else ():
            linked = ids[members[similar_to(held[int(place)].as_py(), others)]].tolist()
            found += [(rows.column("cluster")[0].as_py(), int(pivot[place]), int(ids[place]), i) for i in linked]
        return found

    parts = F.ceil(F.col("size") / PART_ROWS)
    central = F.row_number().over(Window.partitionBy("cluster").orderBy(F.desc("weight"), "doc_id"))
    each = large.select(*columns, F.lit(-1).alias("pivot"), F.pmod(F.xxhash64("doc_id"), parts).alias("part"))
    # A plain limit on the rank, which Spark applies in each task before it shuffles.
    pivots = large.withColumn("rank", central).where(F.col("rank") <= PIVOTS)
    pivots = pivots.select(*columns, (F.col("rank") - 1).alias("pivot"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    tied = stored(
        map_groups(each.unionAll(pivots), ["cluster", "part"], compare, f"cluster long, pivot int, {pair}")
    )

    # Of the pivots, those that share a member with the first or with one tied to it, as bits.
    bits = tied.groupBy("cluster", F.col("right").alias("doc_id")).agg(F.bit_or(F.expr("shiftleft(1, pivot)")).alias("bits"))
    together = F.lit(1)
    for _ in range(PIVOTS):
        together = F.aggregate(
            "sets", together, lambda held, new: F.when(held.bitwiseAND(new) != 0, held.bitwiseOR(new)).otherwise(held)
        )
    main = bits.groupBy("cluster").agg(F.collect_set("bits").alias("sets")).select("cluster", together.alias("main"))
    done = bits.join(main, "cluster").where(F.col("bits").bitwiseAND(F.col("main")) != 0).select("cluster", "doc_id", F.lit(True).alias("done"))
    marked = large.join(done, ["cluster", "doc_id"], "left")
    still_open = marked.groupBy("cluster").agg(F.count_if(F.col("done").isNull()).alias("open")).where("open > 0")

    # Each open member meets all blocks, and each block all blocks of open members.
    down, across = (F.ceil(F.col(name) / SET_BLOCK) for name in ("open", "size"))
    every = marked.join(still_open, "cluster").withColumn("own", F.pmod(F.xxhash64("doc_id"), across))
    zero = F.lit(0).cast("long")
    met = every.select(*columns, F.explode(F.sequence(zero, down - 1)).alias("first"), F.col("own").alias("second"))
    opened = (
        every.where("done IS NULL")
        .withColumn("second", F.explode(F.sequence(zero, across - 1)))
        .where("second <> own")
        .select(*columns, F.pmod(F.hash("doc_id"), down).alias("first"), "second")
    )
    rest = map_groups(met.unionAll(opened), ["cluster", "first", "second"], similar_sets, pair)
    return links.unionAll(tied.select("left", "right")).unionAll(rest)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each row of ``docs``; the smallest of each component is kept."""
    sketches = stored(sketch(docs))
    known = sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    first = stored(
        known.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature"))
    )
    signatures = first.select(F.col("first_id").alias("doc_id"), "signature")

    keys = index_keys(signatures)
    shared = keys.groupBy("key").agg(F.count("*").alias("sharing")).where("sharing > 1")
    listed = stored(keys.join(shared, "key"))
    close = map_groups(
        in_blocks(listed.join(signatures, "doc_id"), "key", "sharing", KEY_BLOCK),
        ["key", "first", "second"],
        close_signatures,
        "left long, right long",
    )
    clusters = stored(connected_components(close).withColumnsRenamed({"node": "doc_id", "component": "cluster"}))

    def sets(rows: pa.RecordBatch) -> dict:
        found = [shingles(text).tobytes() for text in rows.column("text").to_pylist()]
        return {name: rows.column(name) for name in ("doc_id", "cluster", "size", "weight")} | {"shingles": found}

    def load_sets(members: DataFrame) -> DataFrame:
        texts = docs.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(members), "doc_id")
        return map_batches(texts, sets, "doc_id long, cluster long, size long, weight long, shingles binary")

    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    weights = listed.groupBy("doc_id").agg(F.sum("sharing").alias("weight"))
    links = cluster_links(stored(clusters.join(sizes, "cluster").join(weights, "doc_id")), load_sets)
    components = connected_components(links).withColumnRenamed("node", "first_id")
    smallest = first.select("digest", "first_id").join(components, "first_id", "left")
    component = smallest.select("digest", F.coalesce("component", "first_id").alias("linked_id"))
    component_id = F.coalesce("linked_id", "doc_id")
    return sketches.join(component, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest ``doc_id``.

    Rows without an id all stay, and so do different texts under the id that is kept.
    """
    dropped = broadcast_if_small(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct())
    repeated = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    kept = docs.join(dropped, "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(one_each).select(docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which document stands for it."""
    return near_duplicates(read_table(spark, folder, "documents"))
