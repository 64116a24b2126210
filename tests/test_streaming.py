"""Streaming reports: after every file has arrived, in any number of batches
and across a stop and restart, the result equals the batch report."""

import os

from pyspark.sql import functions as F

from golden_data import ITEM_SCHEMA, ITEMS, ORDER_SCHEMA, ORDERS, millis, raw_items, raw_orders
from shoplytics.operators import order_counts, revenue
from shoplytics.sources.tables import canonical_items, canonical_orders
from shoplytics.sources.text_lines import parse_order_lines, quarantine_order_lines
from shoplytics.streaming import reports

# Extra made-up orders: a repeated row, a lower-case and a padded status, a null status.
MORE_ORDERS = ORDERS + [ORDERS[1], (8, millis("2014-07-03 00:00:00"), 16, "complete"),
                        (9, millis("2014-07-03 00:00:00"), 16, "COMPLETE "), (10, None, 17, None)]
MORE_ITEMS = ITEMS + [ITEMS[0], (20, 8, 1, 1, 3.5, 3.5), (21, 10, 1, 1, None, 1.0)]


def arrive(spark, rows, schema, folder, pieces):
    size = max(1, len(rows) // pieces)
    for start in range(0, len(rows), size):
        spark.createDataFrame(rows[start:start + size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_status_counts_survive_restart(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    half = len(MORE_ORDERS) // 2
    for rows in (MORE_ORDERS[:half], MORE_ORDERS[half:]):
        arrive(spark, rows, ORDER_SCHEMA, source, 3)
        reports.order_status_counts_stream(spark, source, ORDER_SCHEMA, result, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted((tuple(r) for r in reports.read_result(spark, result).collect()), key=str)
    expected = order_counts.order_status_counts(canonical_orders(raw_orders(spark, MORE_ORDERS))).collect()
    assert got == sorted((tuple(r) for r in expected), key=str)


def test_daily_revenue_stream_equals_batch(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    orders = raw_orders(spark, MORE_ORDERS)
    half = len(MORE_ITEMS) // 2
    for rows in (MORE_ITEMS[:half], MORE_ITEMS[half:]):
        arrive(spark, rows, ITEM_SCHEMA, source, 2)
        reports.daily_revenue_stream(spark, source, ITEM_SCHEMA, orders, result, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(reports.read_result(spark, result).collect(), key=str)
    expected = revenue.daily_revenue(canonical_orders(orders), canonical_items(raw_items(spark, MORE_ITEMS))).collect()
    assert got == sorted(expected, key=str)


def test_order_lines_ingest_writes_each_line_once(spark, scratch):
    # Made-up text lines, some malformed.
    values = ["1,2014-07-01 00:00:00.0,11,COMPLETE", "header,line", "", "2,2014-02-30,1,X", "3,2014-07-02,12,CLOSED"] * 3
    source, target, bad, ck = (os.path.join(scratch, p) for p in ("src", "tgt", "bad", "ck"))
    rows = [(v,) for v in values]
    for part in (rows[:7], rows[7:]):
        arrive(spark, part, "value string", source, 2)
        query = reports.order_lines_ingest_stream(spark, source, target, bad, ck, fmt="parquet", max_files_per_trigger=1)
        query.awaitTermination()
    lines = spark.createDataFrame(rows, "value string")
    assert sorted(reports.read_ingested(spark, target).collect(), key=str) == sorted(parse_order_lines(lines).collect(), key=str)
    assert sorted(spark.read.parquet(bad).select("value", "reason").collect()) == sorted(
        quarantine_order_lines(lines).collect()
    )


def test_late_cutoff_drops_what_is_exported_after_the_day_closed(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    day, closed = "2014-07-15 10:00:00", millis("2014-07-18 00:00:00")
    # Made-up feeds; with two days' allowance 2014-07-15 closes at the start of the 18th.
    order_feed = [(1, millis(day), 1, "COMPLETE", closed), (2, millis(day), 1, "COMPLETE", closed + 1),
                  (3, None, 1, "CLOSED", closed + 10**10), (4, millis(day), 1, None, 0), (4, millis(day), 1, None, 0)]
    item_feed = [(1, 1, 1, 10.0, 0), (2, 1, 1, 1.5, closed), (3, 1, 1, 99.0, closed + 1), (4, 2, 1, 99.0, 0),
                 (5, 3, 1, 7.0, closed * 2), (6, 4, 1, 2.0, 5), (7, 4, 1, None, 5), (8, 77, 1, 5.0, 0)]
    orders_as, items_as = f"{ORDER_SCHEMA}, exported_at bigint", (
        "order_item_id bigint, order_item_order_id bigint, order_item_quantity int, order_item_subtotal float, exported_at bigint"
    )
    for orders, items in ((order_feed[3:], item_feed[:4]), (order_feed[:3], item_feed[4:])):
        arrive(spark, orders, orders_as, f"{source}/orders", 2)
        arrive(spark, items, items_as, f"{source}/items", 2)
        reports.daily_revenue_late_cutoff_stream(
            spark, f"{source}/orders", orders_as, f"{source}/items", items_as, result, ck, 2, max_files_per_trigger=1
        ).awaitTermination()
    got = sorted((str(r.order_date), r.order_status, r.total_amount, r.total_orders) for r in reports.read_late_cutoff(spark, result).collect() if r.order_status)
    assert got == [("2014-07-15", "COMPLETE", 11.5, 1), ("None", "CLOSED", 7.0, 1)]
    (no_status,) = reports.read_late_cutoff(spark, result).where("order_status IS NULL").collect()
    assert (no_status.total_amount, no_status.total_orders) == (4.0, 1)


def test_items_of_one_order_are_joined_in_several_tasks(spark):
    items = spark.range(1000).selectExpr("id AS order_item_id", "7 AS order_id").select("order_id", reports.item_salt(8))
    orders = spark.range(7, 8).selectExpr("id AS order_id").select("order_id", reports.every_salt(8))
    spread = items.repartition(8, "order_id", "_salt").groupBy(F.spark_partition_id()).count()
    assert spread.count() > 2
    assert items.join(orders, ["order_id", "_salt"]).count() == 1000


def test_bulk_order_streamed_over_batches_counts_once(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    orders = raw_orders(spark, ORDERS)
    # Made-up bulk order: 200 item rows of order 3, spread over every file and both waves.
    bulk = [(1000 + i, 3, 7, 1, 1.0, 1.0) for i in range(200)]
    rows = [r for pair in zip(bulk, ITEMS * 23) for r in pair]
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        arrive(spark, part, ITEM_SCHEMA, source, 4)
        reports.daily_revenue_stream(
            spark, source, ITEM_SCHEMA, orders, result, ck, max_files_per_trigger=1, salt_buckets=4
        ).awaitTermination()
    got = sorted(reports.read_result(spark, result).collect(), key=str)
    expected = revenue.daily_revenue(canonical_orders(orders), canonical_items(raw_items(spark, rows))).collect()
    assert got == sorted(expected, key=str)


def test_result_snapshots_replace_each_other(spark, scratch):
    from shoplytics.streaming.reports import result_writer

    path = os.path.join(scratch, "result")
    write = result_writer(path)
    first = spark.createDataFrame([("A", 1), ("B", 2)], "order_status string, order_count bigint")
    second = spark.createDataFrame([("A", 3)], "order_status string, order_count bigint")
    write(first, 0)
    assert sorted(reports.read_result(spark, path).collect()) == sorted(first.collect())
    write(second, 1)
    write(second, 1)
    assert reports.read_result(spark, path).collect() == second.collect()


def state_rows(query):
    query.awaitTermination()
    return sum(operator.numRowsUpdated for progress in query.recentProgress for operator in progress.stateOperators)


def test_late_cutoff_state_holds_few_rows_of_a_bulk_order(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    orders_as = f"{ORDER_SCHEMA}, exported_at bigint"
    items_as = "order_item_id bigint, order_item_order_id bigint, order_item_quantity int, order_item_subtotal float, exported_at bigint"
    day = millis("2014-07-15 10:00:00")
    arrive(spark, [(1, day, 1, "COMPLETE", day)], orders_as, f"{source}/orders", 1)
    # Made-up bulk order, exported over a minute.
    arrive(spark, [(i, 1, 1, 1.25, day + i) for i in range(600)], items_as, f"{source}/items", 1)
    query = reports.daily_revenue_late_cutoff_stream(spark, f"{source}/orders", orders_as, f"{source}/items", items_as, result, ck)
    assert 0 < state_rows(query) <= 10
    (row,) = reports.read_late_cutoff(spark, result).collect()
    assert (row.total_amount, row.total_orders) == (750.0, 1)


def test_daily_revenue_state_holds_each_order_once(spark, scratch):
    source, result, ck = (os.path.join(scratch, p) for p in ("src", "res", "ck"))
    # Made-up items, 20 of each of three orders.
    arrive(spark, [(i, 1 + i % 3, 1, 1, 1.0, 1.0) for i in range(60)], ITEM_SCHEMA, source, 1)
    query = reports.daily_revenue_stream(spark, source, ITEM_SCHEMA, raw_orders(spark, ORDERS), result, ck)
    assert state_rows(query) == 3
