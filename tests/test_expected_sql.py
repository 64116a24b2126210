"""Every report with expected SQL equals DuckDB's brute-force answer, on the
regular tables and on the small tables full of nulls, repeats and repeated keys."""

import pytest

from compare import data_dir, duckdb_rows, multiset_diff
from shoplytics.plans import table_reports
from shoplytics.plans.expected import expected_sql, expected_sql_names

BATCH = [n for n in expected_sql_names() if hasattr(table_reports, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_matches_expected_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(table_reports, name)(spark, path)
    rows = df.collect()
    columns, expected = duckdb_rows(expected_sql(name), path)
    assert df.columns == columns
    assert not multiset_diff(rows, expected)
