"""Readers: Avro exports and plain text files round-trip to the canonical schema."""

import os

from golden_data import ORDERS, raw_items, raw_orders
from shoplytics.sources import avro
from shoplytics.sources.tables import canonical_items, canonical_orders
from shoplytics.sources.text_lines import parse_order_lines, parse_product_lines, read_lines


def test_avro_orders_and_items_round_trip(spark, scratch):
    avro.write_avro(raw_orders(spark), os.path.join(scratch, "orders"))
    avro.write_avro(raw_items(spark), os.path.join(scratch, "items"))
    orders = avro.read_orders_avro(spark, os.path.join(scratch, "orders"))
    items = avro.read_items_avro(spark, os.path.join(scratch, "items"))
    assert orders.schema == canonical_orders(raw_orders(spark)).schema
    assert sorted(orders.collect()) == sorted(canonical_orders(raw_orders(spark)).collect())
    assert sorted(items.collect()) == sorted(canonical_items(raw_items(spark)).collect())


def test_text_files_are_read_line_by_line(spark, scratch):
    folder = os.path.join(scratch, "orders_text")
    os.makedirs(folder)
    # Made-up order lines written as a text export.
    with open(os.path.join(folder, "part-1.txt"), "w") as f:
        f.write("order_id,order_date,order_customer_id,order_status\n")
        for order_id, _, customer, status in ORDERS:
            f.write(f"{order_id},2014-07-01 00:00:00.0,{customer},{status}\n")
        f.write("\n")
    lines = read_lines(spark, folder)
    assert lines.count() == len(ORDERS) + 2
    assert parse_order_lines(lines).count() == len(ORDERS)


def test_parquet_line_tables_are_read_by_value(spark, scratch):
    path = os.path.join(scratch, "product_lines.parquet")
    spark.createDataFrame([("1|2|Shoe||9.99|img/1",), ("bad",)], "value string").write.parquet(path)
    lines = read_lines(spark, path)
    assert [tuple(r)[:2] for r in parse_product_lines(lines).collect()] == [(1, 2)]
