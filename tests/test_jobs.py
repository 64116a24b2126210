"""The standalone jobs, run through their command-line entry points."""

import os

from golden_data import write_tables
from shoplytics.plans import order_text_job, price_job, revenue_job
from shoplytics.sinks.exports import data_files


def test_revenue_job_command(spark, scratch, capsys):
    folder = write_tables(spark, os.path.join(scratch, "tables"))
    out = os.path.join(scratch, "out")
    revenue_job.main(["--orders", f"{folder}/shop_orders.parquet", "--items", f"{folder}/order_items.parquet",
                      "--output", out])
    assert "orders read: 7" in capsys.readouterr().out
    for name in revenue_job.REPORT_NAMES:
        for form in revenue_job.FORMS:
            assert len(data_files(spark, revenue_job.report_path(out, name, form), "text" if form == "csv" else "parquet")) == 1


def test_price_job_command(spark, scratch):
    lines = os.path.join(scratch, "catalogue")
    os.makedirs(lines)
    # Made-up catalogue lines.
    with open(os.path.join(lines, "products.txt"), "w") as f:
        f.write("1|2|Shoe||59.98|img/1\n2|2|Cap||10.00|img/2\nnot a product line\n")
    out = os.path.join(scratch, "out")
    price_job.main(["--lines", lines, "--output", out, "--quarantine", os.path.join(scratch, "bad"), "--cap", "100"])
    stats = spark.read.parquet(os.path.join(out, "category_price_stats")).collect()
    assert [tuple(r) for r in stats] == [(2, 59.98, 2, 34.99, 10.0)]
    assert spark.read.parquet(os.path.join(scratch, "bad")).count() == 1
    own = [os.path.join(scratch, name) for name in ("a", "b", "c")]
    price_job.main(["--lines", lines, "--quarantine", os.path.join(scratch, "bad2"), "--category-price-stats", own[0],
                    "--category-price-stats-sql", own[1], "--category-price-stats-rows", own[2]])
    assert [spark.read.parquet(p).count() for p in own] == [1, 1, 1]


def test_order_text_job_command(spark, scratch, capsys):
    lines = os.path.join(scratch, "orders")
    os.makedirs(lines)
    # Made-up order lines.
    with open(os.path.join(lines, "orders.txt"), "w") as f:
        f.write("1,2014-07-01 00:00:00.0,11,COMPLETE\n2,2014-07-02 00:00:00.0,12,CLOSED\n3,2014-06-30,13,COMPLETE\nheader\n")
    order_text_job.main(["--lines", lines, "--quarantine", os.path.join(scratch, "bad"), "--month", "2014-07"])
    printed = capsys.readouterr().out.splitlines()
    assert "status\tCOMPLETE - 2" in printed
    assert "daily\t2014-07-02 00:00:00.0 - 1 - CLOSED" in printed
    assert "monthly\t2014-07  2  (CLOSED,1)" in printed
    assert "yearly\t2014  3  (COMPLETE,2)" in printed


def test_report_command(spark, scratch, capsys):
    from shoplytics.__main__ import main, report_names

    folder = write_tables(spark, os.path.join(scratch, "tables"))
    main(["--list"])
    assert "daily_revenue" in capsys.readouterr().out.split()
    assert "category_price_stats" in report_names()
    out = os.path.join(scratch, "daily.csv")
    main(["daily_revenue", folder, "--output", out, "--format", "csv"])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert "2014-07-01,COMPLETE,126.25,3" in lines
    prices_csv = os.path.join(scratch, "prices.csv")
    main(["category_price_stats", folder, "--output", prices_csv, "--format", "csv"])
    assert sorted(r.value for r in spark.read.text(prices_csv).collect())[0] == "2,59.98,2,26.66,10.00"
    rows_csv = os.path.join(scratch, "rows.csv")
    main(["category_price_stats_rows", folder, "--output", rows_csv, "--format", "csv"])
    assert "3,1.01,2,1.005,1.00" in [r.value for r in spark.read.text(rows_csv).collect()]
    capped = os.path.join(scratch, "prices")
    main(["category_price_stats", folder, "--set", "cap=11", "--output", capped])
    assert [tuple(r)[:3] for r in spark.read.parquet(capped).collect()] == [(2, 10.0, 1), (3, 1.01, 2), (5, -5.0, 1)]


def test_registered_views_answer_sql(spark, scratch):
    from shoplytics.plans.sql_reports import register_views

    folder = write_tables(spark, os.path.join(scratch, "tables"))
    for name in ("order_lines", "product_lines"):
        spark.createDataFrame([("1,2014-07-01,5,COMPLETE",) if name == "order_lines" else ("1|2|Shoe||9.99|img",)],
                              "value string").write.parquet(os.path.join(folder, f"{name}.parquet"))
    names = register_views(spark, folder, prefix="shop_")
    assert "shop_order_revenue" in names
    revenue = spark.sql(
        "SELECT order_status, sum(amount_cents) AS cents FROM shop_order_revenue GROUP BY order_status ORDER BY 1"
    ).collect()
    assert [tuple(r) for r in revenue] == [("CLOSED", 1000), ("COMPLETE", 17575), ("PENDING", 30)]
    assert spark.sql("SELECT count(*) FROM shop_order_lines").first()[0] == 1
