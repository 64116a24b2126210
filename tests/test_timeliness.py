"""Export lags against plain Python, and restatements against the monthly revenue report."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import duckdb
import pytest
from compare import data_dir

from shoplytics.operators import monthly_revenue
from shoplytics.plans import table_reports as tr

LAGS = """
WITH orders AS (SELECT DISTINCT * FROM '@order_feed.parquet' WHERE order_date IS NOT NULL),
     items AS (SELECT DISTINCT * FROM '@item_feed.parquet')
SELECT 'orders', strftime(epoch_ms(order_date), '%Y-%m'), order_status, exported_at - order_date FROM orders
UNION ALL
SELECT 'items', strftime(epoch_ms(order_date), '%Y-%m'), order_status, i.exported_at - order_date
FROM items i JOIN orders ON order_item_order_id = order_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_lags(spark, folder):
    groups = defaultdict(list)
    for *key, lag in duckdb.connect().execute(LAGS.replace("@", f"{data_dir(folder)}/")).fetchall():
        groups[tuple(key)].append(lag / 3_600_000)
    found = tr.order_export_lag(spark, data_dir(folder)).collect()
    assert len(found) == len(groups) and {tuple(row[:3]) for row in found} == groups.keys()
    for row in found:
        lags = sorted(groups[tuple(row[:3])])
        assert (row.row_count, row.max_lag_hours) == (len(lags), lags[-1])
        for share, lag in ((0.5, row.median_lag_hours), (0.9, row.p90_lag_hours), (0.99, row.p99_lag_hours)):
            below, up_to = bisect_left(lags, lag), bisect_right(lags, lag)
            assert below < up_to and below <= (share + 0.001) * len(lags) and up_to >= (share - 0.001) * len(lags)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_restatement_is_the_monthly_revenue(spark, folder):
    last = {}
    for row in sorted(tr.revenue_restatements(spark, data_dir(folder)).collect(), key=lambda r: r.known_month):
        last[row.order_month] = row.known_amount
    final = monthly_revenue(*tr._feeds(spark, data_dir(folder))).collect()
    assert last == {row.order_month: row.month_amount for row in final}
