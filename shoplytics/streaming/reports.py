"""Reports kept up to date while export files keep arriving.

Every query reads a folder that receives new Parquet (or text) files, keeps
its progress and state in a checkpoint folder, and can be stopped and
restarted at any point without losing or double counting rows: Spark's
file source records which files each micro-batch read, its state store
holds the aggregates, and every write below is keyed by the micro-batch id,
so a replayed batch rewrites exactly what it wrote before.

* ``order_status_counts_stream``: orders per exact status.
* ``daily_revenue_stream``: item rows stream in and are joined to the order
  book; revenue per day and status. The state counts the items of each order,
  so each order adds one to its group the first time any of its items arrives.
* ``order_lines_ingest_stream``: comma text lines parsed into a typed order
  table, malformed lines appended to a quarantine with a reason.
* ``daily_revenue_late_cutoff_stream``: orders and items both stream in, in
  any order; each day closes a lateness allowance after its end, and rows
  exported after that are dropped.

A bulk order may own a large share of all items. Streams don't spread the rows of
one order over tasks, so item rows are summed before they are dealt out by order.

The two revenue reports remember every order. Their state is kept by RocksDB, on
disk with a bounded cache, so it may outgrow the executors' memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplytics.functions import cents, cents_to_double, epoch_millis_to_utc
from shoplytics.functions.columns import cents_halves, sum_cents, sum_halves
from shoplytics.sources.tables import canonical_orders
from shoplytics.sources.text_lines import checked_order_lines

_STORE = "spark.sql.streaming.stateStore"
LARGE_STATE = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _file_stream(spark: SparkSession, source: str, schema: StructType | str, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _start_with_large_state(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream whose state is kept on disk; a stream takes its settings from the session as it starts."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key, None) for key in LARGE_STATE}
    try:
        for key, value in LARGE_STATE.items():
            conf.set(key, value)
        return _start(df, mode, sink, checkpoint, available_now)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def result_writer(path: str):
    """A batch writer that replaces the result table with the batch's complete result.

    The result sits in one partition (``snapshot=current``) written with
    dynamic partition overwrite: the new files are staged while the batch is
    written and swapped in at commit, so readers see the previous complete
    result until then. A replayed batch writes the same snapshot again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # A shuffle, so that the aggregation's state stays spread over its own tasks.
        snapshot = batch.repartition(1).withColumn("snapshot", F.lit("current"))
        snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot").parquet(path)

    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The current complete result written by a continuously updated report."""
    return spark.read.parquet(path).where(F.col("snapshot") == "current").drop("snapshot")


def order_status_counts_stream(
    spark: SparkSession,
    source: str,
    schema: StructType | str,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Orders per exact status over typed order files arriving in ``source``.

    After each micro-batch ``result`` holds the complete counts
    (order_status, order_count); the counts live in the state store, one
    entry per status, so a batch costs its own rows only.
    """
    orders = _file_stream(spark, source, schema, "parquet", max_files_per_trigger)
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return _start(counts, "complete", result_writer(result), checkpoint, available_now)


def item_salt(buckets: int) -> Column:
    """One of ``buckets`` numbers for each item row, to spread the items of one order."""
    return F.pmod(F.xxhash64("order_item_id"), F.lit(buckets)).cast("int").alias("_salt")


def every_salt(buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_salt")


def daily_revenue_stream(
    spark: SparkSession,
    item_source: str,
    item_schema: StructType | str,
    orders: DataFrame,
    result: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    salt_buckets: int = 8,
) -> StreamingQuery:
    """Daily revenue per status as typed item files arrive in ``item_source``.

    ``orders`` is the typed order export (epoch milliseconds) as a table.

    The state counts the items of each order so far. An order whose count is that
    of the current micro-batch alone is new, and adds one to its (day, status)
    group; every item adds its amount, once for each copy of its order. Both are
    summed per order before the join to ``orders``, which is an ordinary join of
    tables: a small micro-batch is sent to the orders and doesn't shuffle them.

    Items for old days still count and orphan items are dropped by the inner
    join. The totals after each micro-batch are kept under its number beside the
    progress in ``checkpoint``, so a repeated one starts from those before it.
    After each batch ``result`` holds the complete report: order_date,
    order_status, total_amount double, total_orders. ``salt_buckets`` is accepted
    for earlier callers: sums per order need no salt.
    """
    items = _file_stream(spark, item_source, item_schema, "parquet", max_files_per_trigger)
    order_id = F.col("order_item_order_id").alias("order_id")
    amount = cents("order_item_subtotal", items.schema["order_item_subtotal"].dataType).alias("amount_cents")
    counts = items.groupBy(order_id).agg(F.count("*").alias("items"))
    arriving = items.select(order_id, amount, F.lit(None).cast("bigint").alias("items")).unionByName(
        counts.select("order_id", F.lit(None).cast("bigint").alias("amount_cents"), "items")
    )
    order_days = canonical_orders(orders).select("order_id", F.to_date("order_date").alias("order_date"), "order_status")
    day = ["order_date", "order_status"]

    def add(batch: DataFrame, batch_id: int) -> None:
        arrived = F.count_if(F.col("items").isNull())
        per_order = batch.groupBy("order_id").agg(
            sum_cents("amount_cents").alias("total_cents"), (arrived == F.max("items")).cast("bigint").alias("total_orders")
        )
        # Stored, so that the join is planned by the size of this micro-batch.
        per_order.write.mode("overwrite").parquet(f"{checkpoint}/arrived")
        pairs = spark.read.parquet(f"{checkpoint}/arrived").join(order_days, "order_id")
        copies = pairs.groupBy("order_id", *day).agg(
            F.sum("total_cents").cast("decimal(38,0)").alias("total_cents"), F.max("total_orders").alias("total_orders")
        )
        changes = copies.drop("order_id")
        if batch_id:
            changes = changes.unionByName(spark.read.parquet(f"{checkpoint}/totals/{batch_id - 1}"))
        totals = changes.groupBy(day).agg(
            F.sum("total_cents").cast("decimal(38,0)").alias("total_cents"), F.sum("total_orders").alias("total_orders")
        )
        totals.write.mode("overwrite").parquet(f"{checkpoint}/totals/{batch_id}")
        report = spark.read.parquet(f"{checkpoint}/totals/{batch_id}").select(
            *day, cents_to_double("total_cents").alias("total_amount"), "total_orders"
        )
        result_writer(result)(report, batch_id)

    return _start_with_large_state(arriving, "update", add, checkpoint, available_now)


def order_lines_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    checkpoint: str,
    fmt: str = "text",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse comma text order lines arriving in ``source`` into typed orders.

    Valid rows are appended to ``target`` (order_id, order_date,
    order_customer_id, order_status), malformed lines with their reason to
    ``quarantine`` (value, reason). Both tables are partitioned by the
    micro-batch id and each batch replaces only its own partition, so a
    batch replayed after a failure is written once. ``fmt`` is 'text' for
    plain text files or 'parquet' for files with a ``value`` column.
    """
    lines = _file_stream(spark, source, "value string", fmt, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only malformed lines are held as text, next to the typed fields of the others.
        text = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        fields = "reason", "order_id", "order_date", "order_customer_id", "order_status"
        checked = checked_order_lines(batch).select(text, *fields, F.lit(batch_id).alias("batch_id")).persist()
        valid = checked.where(F.col("reason").isNull()).select(
            "order_id", "order_date", "order_customer_id", "order_status", "batch_id"
        )
        bad = checked.where(F.col("reason").isNotNull()).select("value", "reason", "batch_id")
        for rows, path in ((valid, target), (bad, quarantine)):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
        checked.unpersist()

    return _start(lines, "append", write, checkpoint, available_now)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The typed orders written by ``order_lines_ingest_stream``."""
    return spark.read.parquet(target).select("order_id", "order_date", "order_customer_id", "order_status")


def sum_early(items: DataFrame) -> DataFrame:
    """Sum ``upper`` and ``lower`` over rows that are equal in all other columns, within each batch of rows a task reads.

    A streaming join has no such step of its own. It leaves few rows of a bulk order.
    """
    keys = [column for column in items.columns if column not in ("upper", "lower")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summed = pa.Table.from_batches([batch]).group_by(keys).aggregate([("upper", "sum"), ("lower", "sum")])
            yield from summed.rename_columns([*keys, "upper", "lower"]).to_batches()

    rows = items.select(*keys, "upper", "lower")
    return rows.mapInArrow(run, rows.schema)


def daily_revenue_late_cutoff_stream(
    spark: SparkSession,
    order_source: str,
    order_schema: StructType | str,
    item_source: str,
    item_schema: StructType | str,
    result: str,
    checkpoint: str,
    lateness_days: int = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    salt_buckets: int = 1,
) -> StreamingQuery:
    """Daily revenue per status over order and item feeds, closing each UTC day
    ``lateness_days`` after its end.

    Every row tells when it was exported (``exported_at``, epoch
    milliseconds). Order rows exported after their day has closed are dropped,
    and so are item rows exported after the day of their order has closed.
    Orders without a date have no day and are never late. What counts depends
    only on the rows, so neither the order of arrival nor batches, stops and
    restarts change the result.

    Rows of either feed wait in the join's state for their partners. The state
    holds ``salt_buckets`` copies of every order; more than one spreads the items
    of a bulk order over as many tasks. Each
    micro-batch adds its revenue per order to the folder ``result``/orders,
    under its own number, so a repeated batch is written once;
    ``read_late_cutoff`` sums these up at any time.
    """
    day_ms = 86_400_000
    closes = (F.floor(F.col("order_date") / day_ms) + 1 + lateness_days) * day_ms
    orders = (
        _file_stream(spark, order_source, order_schema, "parquet", max_files_per_trigger)
        .select(
            "order_id",
            "order_status",
            F.to_date(epoch_millis_to_utc("order_date")).alias("order_day"),
            closes.alias("closes"),
            "exported_at",
        )
        .where("closes IS NULL OR exported_at <= closes")
        .drop("exported_at")
        .select("*", every_salt(salt_buckets))
    )
    items = _file_stream(spark, item_source, item_schema, "parquet", max_files_per_trigger)
    upper, lower = cents_halves(cents("order_item_subtotal", items.schema["order_item_subtotal"].dataType))
    # Days close at midnight, so the next midnight tells as much as the time of the export.
    midnight = F.col("exported_at") + F.pmod(-F.col("exported_at"), F.lit(day_ms))
    amounts = sum_early(
        items.select(
            F.col("order_item_order_id").alias("order_id"),
            item_salt(salt_buckets),
            midnight.alias("exported_by"),
            upper.alias("upper"),
            lower.alias("lower"),
        )
    )
    pairs = amounts.join(orders, ["order_id", "_salt"]).where("closes IS NULL OR exported_by <= closes")

    def add(batch: DataFrame, batch_id: int) -> None:
        per_order = batch.groupBy("order_day", "order_status", "order_id").agg(sum_halves("upper", "lower").alias("amount_cents"))
        per_order.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(f"{result}/orders")

    return _start_with_large_state(pairs, "append", add, checkpoint, available_now)


def read_late_cutoff(spark: SparkSession, result: str) -> DataFrame:
    """Daily revenue over all that has arrived in time: order_date, order_status, total_amount, total_orders."""
    per_order = spark.read.parquet(f"{result}/orders").groupBy("order_day", "order_status", "order_id")
    daily = per_order.agg(F.sum("amount_cents").alias("amount_cents")).groupBy("order_day", "order_status")
    return daily.agg(F.sum("amount_cents").alias("total_cents"), F.count("*").alias("total_orders")).select(
        F.col("order_day").alias("order_date"),
        "order_status",
        cents_to_double("total_cents").alias("total_amount"),
        "total_orders",
    )
