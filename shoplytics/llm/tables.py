"""Readers of the corpus tables and the Arrow plumbing the operators share."""

from __future__ import annotations

import ctypes
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoplytics.session import checkpoint_root

BATCH_BYTES = 2_500_000
BROADCAST_ROWS = 1_000_000
COUNTED_KEYS = 400_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table exported as ``NAME.parquet`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for several later reads."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a few numbers a row, marked for a broadcast if it has at most ``BROADCAST_ROWS`` rows.

    It is stored to count it. Joins with a larger one shuffle both sides.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def ddl(df: DataFrame) -> str:
    """The columns of ``df`` as a schema text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has, in either case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``BATCH_BYTES`` of text, so that long texts don't fill the memory together."""
    if "text" in batch.schema.names:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
    else:
        cuts = [0, batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def releasing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run``, after which the process gives back the memory that it has freed.

    Spark keeps worker processes for later tasks. What large arrays leave behind
    in each would otherwise add up while other stages run.
    """

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Of NumPy's and Python's own memory; only the GNU C library has and needs this call.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run_and_release


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to Arrow batches of bounded size; it returns columns by name for ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                columns = function(part)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in target], schema=target)

    return df.mapInArrow(releasing(run), schema)


def count_in_tasks(df: DataFrame, update: Callable[[Counter, pa.RecordBatch], None], key: str) -> DataFrame:
    """(``key``, n): what ``update`` adds to a counter for each batch; ``key`` is a name and a type.

    A key comes more than once: from each task, and again whenever a task holds ``COUNTED_KEYS`` keys.
    """
    schema = f"{key}, n long"
    target = to_arrow_schema(StructType.fromDDL(schema))

    def table(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(part, field.type) for part, field in zip((counts.keys(), counts.values()), target)]
        return pa.RecordBatch.from_arrays(columns, schema=target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in chain.from_iterable(map(bounded, batches)):
            update(counts, rows)
            if len(counts) > COUNTED_KEYS:
                yield table(counts)
                counts = Counter()
        if counts:
            yield table(counts)

    return df.mapInArrow(releasing(run), schema)


def count_keys(df: DataFrame, update: Callable[[Counter, pa.RecordBatch], None], key: str) -> DataFrame:
    """(``key``, n): the sum of what ``update`` adds to counters, with one row for each key."""
    return count_in_tasks(df, update, key).groupBy(key.split()[0]).agg(F.sum("n").alias("n"))


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each group; it returns tuples for ``schema``.

    Groups are read one after another from sorted partitions, which costs far
    less than a call of Spark's grouped functions for each of many small groups.
    A group must fit into memory.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            if batch is not None:
                columns = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
                changed = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
                first = tuple(column[0] for column in columns)
                starts = [*([0] if first != last else []), *(np.flatnonzero(changed) + 1).tolist()]
                last = tuple(column[-1] for column in columns)
            else:
                starts = [0]
            rows: list[tuple] = []
            for start, end in zip([None, *starts], [*starts, None]):
                if start is not None and end is not None:
                    rows += function(pa.Table.from_batches([batch.slice(start, end - start)]))
                elif end is not None:
                    held += [batch.slice(0, end)] if end else []
                    if held:
                        rows += function(pa.Table.from_batches(held))
                    held = []
                elif batch is not None:
                    held.append(batch.slice(start or 0))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(releasing(run), schema)
