"""The catalogue load against plain Python, and its rules on small rows."""

from collections import defaultdict

import pytest
from compare import data_dir

from shoplytics.plans import catalogue_job
from shoplytics.plans import table_reports as tr
from shoplytics.sources import tables

COLUMNS = tables.PRODUCT_COLUMNS


def merged(products, lines):
    """(catalogue rows, ids of conflicts) by the rule of the load, one product at a time."""
    typed, text = {row[0]: row for row in products}, defaultdict(list)
    for row in lines:
        text[row[0]].append(row)
    catalogue, conflicts = set(), set()
    for key in typed.keys() | text.keys():
        values = []
        for i in range(1, len(COLUMNS)):
            value = typed[key][i] if key in typed else None
            if value is None:
                offered = {row[i] for row in text[key]}
                value = offered.pop() if len(offered) == 1 else None
                if offered and value is None:
                    conflicts.add(key)
            values.append(value)
        catalogue.add((key, *values))
    return catalogue, conflicts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_load(spark, scratch, folder):
    path = data_dir(folder)
    products = tables.canonical_products(tables.read_table(spark, path, "products")).collect()
    expected, conflicts = merged(products, tr.parse_product_lines(spark, path).collect())
    found = tr.load_product_catalogue(spark, path, scratch).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert sorted(row.product_id for row in spark.read.parquet(f"{scratch}/conflicts").collect()) == sorted(conflicts)
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert bad.count() == tr.quarantine_product_lines(spark, path).count() and bad.where("reason IS NULL").isEmpty()
    again = tr.load_product_catalogue(spark, path, scratch).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_lines_fill_only_what_is_missing(spark, scratch):
    schema = "product_id long, product_category_id int, product_name string, product_description string, " \
             "product_price float, product_image string"
    products = spark.createDataFrame(
        [(1, None, "Tent", "", 0.0, "a"), (1, None, "Tent", "", 0.0, "a"), (2, 7, "Oar", None, None, "b")], schema
    )
    lines = ["1|5|Other|text|9.99|z", "1|5|Other|text|9.99|z", "2|7|Oar|one|3.00|b", "2|7|Oar|two|3.00|b",
             "3|1|Café|x|-1.50|c", "3|1|Café|x|-1.50|c", "4|1|short"]
    paths = [f"{scratch}/{name}" for name in ("catalogue", "quarantine", "conflicts")]
    rows = spark.createDataFrame([(line,) for line in lines], "value string")
    found = catalogue_job.run(spark, tables.canonical_products(products), rows, *paths).collect()
    assert {tuple(str(v) for v in row) for row in found} == {
        ("1", "5", "Tent", "", "0.00", "a"),
        ("2", "7", "Oar", "None", "3.00", "b"),
        ("3", "1", "None", "x", "-1.50", "c"),
    }
    conflicts = {row.product_id: row.conflicts for row in spark.read.parquet(paths[2]).collect()}
    assert conflicts == {2: ["product_description"], 3: ["product_name"]}
    assert [row.value for row in spark.read.parquet(paths[1]).collect()] == ["4|1|short"]


def test_empty_exports(spark):
    products = spark.createDataFrame([], tables.STORED_SCHEMAS["products"])
    assert catalogue_job.merged_catalogue(tables.canonical_products(products), tables.canonical_products(products)).isEmpty()
