"""Exports: one file per report, the right codec, report order, and the
overwrite / fail-if-exists rules."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from golden_data import raw_items, raw_orders, raw_products, write_tables
from shoplytics.operators.joins import order_revenue
from shoplytics.operators.revenue import daily_revenue_csv_fields
from shoplytics.plans import price_job, revenue_job
from shoplytics.sinks.exports import csv_lines, data_files, read_lines_numbered, write_csv_report, write_parquet_report
from shoplytics.sources.tables import canonical_items, canonical_orders, canonical_products


def codecs(folder):
    files = glob.glob(os.path.join(folder, "*.parquet"))
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files}


def test_csv_export_is_one_ordered_file(spark, scratch):
    per_order = order_revenue(canonical_orders(raw_orders(spark)), canonical_items(raw_items(spark)))
    out = os.path.join(scratch, "daily")
    write_csv_report(daily_revenue_csv_fields(per_order), out, ("total_amount",))
    assert len(data_files(spark, out, "text")) == 1
    lines = [r.value for r in read_lines_numbered(spark, out).orderBy("line_no").collect()]
    assert lines == [
        "2014-08-01,COMPLETE,49.50,1",
        "2014-07-01,COMPLETE,126.25,3",
        "2014-07-01,PENDING,0.30,1",
        "2013-12-31,CLOSED,10.00,1",
    ]
    with pytest.raises(AnalysisException):
        write_csv_report(daily_revenue_csv_fields(per_order), out, ("total_amount",))


def test_csv_quoting(spark):
    # Made-up field values that need quoting.
    df = spark.createDataFrame([("a,b", 'say "hi"', " pad ", None, "line\nbreak")], "a string, b string, c string, d string, e string")
    assert csv_lines(df).first().value == '"a,b","say ""hi""", pad ,,"line\nbreak"'


def test_revenue_job_writes_nine_single_files(spark, scratch):
    orders, items = canonical_orders(raw_orders(spark)), canonical_items(raw_items(spark))
    out = os.path.join(scratch, "revenue")
    daily, rows = revenue_job.run(spark, orders, items, out)
    assert rows == 7
    for name in revenue_job.REPORT_NAMES:
        for form in revenue_job.FORMS:
            path = revenue_job.report_path(out, name, form)
            assert len(data_files(spark, path, "text" if form == "csv" else "parquet")) == 1
        assert codecs(revenue_job.report_path(out, name, "gzip")) == {"GZIP"}
        assert codecs(revenue_job.report_path(out, name, "snappy")) == {"SNAPPY"}
    back = spark.read.parquet(revenue_job.report_path(out, "daily_revenue", "snappy"))
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in daily.schema]
    assert back.collect() == daily.collect()
    csv = [r.value for r in read_lines_numbered(spark, revenue_job.report_path(out, "revenue_by_timestamp", "csv")).collect()]
    assert csv[1] == "2014-07-01 12:00:00,COMPLETE,1.25,1"


def test_parquet_export_replaces_old_output(spark, scratch):
    products = canonical_products(raw_products(spark))
    paths = {name: os.path.join(scratch, name) for name in price_job.REPORT_NAMES}
    reports = price_job.price_reports(spark, products, 100)
    price_job.export_price_reports(reports, paths)
    price_job.export_price_reports(reports, paths)
    for name, path in paths.items():
        assert len(data_files(spark, path)) == 1
        assert codecs(path) == {"SNAPPY"}
        assert sorted(spark.read.parquet(path).collect()) == sorted(reports[name].collect())
    with pytest.raises(ValueError):
        price_job.export_price_reports(reports, {n: scratch for n in price_job.REPORT_NAMES})


def test_price_job_over_text_lines(spark, scratch):
    # Made-up catalogue lines.
    lines = spark.createDataFrame(
        [("product_id|product_category_id|x|y|z|w",), ("1|2|Shoe||59.98|img/1",), ("2|2|Cap||10.00|img/2",),
         ("3|2|Tent||100.00|img/3",), ("4|3|Bat||N/A|img/4",)],
        "value string",
    )
    paths = {name: os.path.join(scratch, name) for name in price_job.REPORT_NAMES}
    stats = price_job.run(spark, lines, paths, os.path.join(scratch, "bad"), 100)
    assert [tuple(r) for r in stats.collect()] == [(2, 59.98, 2, 34.99, 10.0)]
    assert spark.read.parquet(os.path.join(scratch, "bad")).count() == 2


def test_table_folder_exports(spark, scratch):
    from shoplytics.plans import table_reports

    folder = write_tables(spark, os.path.join(scratch, "tables"))
    gz = table_reports.export_revenue_parquet_gzip(spark, folder)
    assert [tuple(r)[:2] for r in gz.collect()][0] == (table_reports.daily_revenue(spark, folder).first()[0], "COMPLETE")
    lines = table_reports.export_daily_revenue_csv(spark, folder).collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]


def test_one_file_keeps_the_order_of_many_partitions(spark, scratch):
    rows = spark.range(0, 5000, 1, 7).selectExpr("(id * 7919) % 5000 AS n", "id AS amount")
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert rows.orderBy("n").rdd.getNumPartitions() == 9
        write_parquet_report(rows.orderBy("n"), f"{scratch}/parquet")
        write_csv_report(rows.orderBy("n"), f"{scratch}/csv")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert len(data_files(spark, f"{scratch}/parquet")) == 1
    (file,) = glob.glob(f"{scratch}/parquet/*.parquet")
    assert pq.read_table(file).column("n").to_pylist() == list(range(5000))
    (file,) = glob.glob(f"{scratch}/csv/*.txt")
    with open(file) as lines:
        assert [int(line.split(",")[0]) for line in lines] == list(range(5000))


def test_reports_go_where_the_caller_says(spark, scratch):
    from shoplytics.plans import table_reports

    folder = write_tables(spark, os.path.join(scratch, "tables"))
    for name in ("export_revenue_parquet_gzip", "export_price_stats_parquet_snappy"):
        path = os.path.join(scratch, name)
        first = getattr(table_reports, name)(spark, folder, path=path).collect()
        assert getattr(table_reports, name)(spark, folder, path=path).collect() == first
        files = glob.glob(f"{path}/**/*.parquet", recursive=True)
        assert len(files) == 3


def test_rejected_lines_are_written(spark, scratch):
    from shoplytics.plans import table_reports

    # Made-up lines, some malformed.
    lines = [("1,2014-07-01 00:00:00.0,11,COMPLETE",), ("header,line",), ("1\n,2014-07-01,11,CLOSED",), ("1|2|Shoe||59.98|img/1",)]
    for name in ("order_lines", "product_lines"):
        spark.createDataFrame(lines, "value string").write.parquet(f"{scratch}/{name}.parquet")
        found = getattr(table_reports, f"quarantine_{name}")(spark, scratch, path=f"{scratch}/bad-{name}")
        back = spark.read.parquet(f"{scratch}/bad-{name}").collect()
        assert len(back) == 3 and sorted(found.collect()) == sorted(back)
        assert all(row.reason for row in back)
