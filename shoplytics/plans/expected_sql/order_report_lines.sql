WITH o AS (
  SELECT epoch_ms(order_date) AS ts, order_status FROM shop_orders
), status AS (
  SELECT order_status, count(*) AS n FROM o GROUP BY ALL
), daily AS (
  SELECT ts, order_status, count(*) AS n FROM o WHERE strftime(ts, '%Y-%m') = '2014-07' GROUP BY ALL
), monthly AS (
  SELECT strftime(ts, '%Y-%m') AS p, order_status, count(*) AS n FROM o GROUP BY ALL
), yearly AS (
  SELECT strftime(ts, '%Y') AS p, order_status, count(*) AS n FROM o GROUP BY ALL
)
SELECT 'status' AS report,
       row_number() OVER (ORDER BY n DESC, order_status ASC NULLS FIRST) AS line_no,
       coalesce(order_status, 'null') || ' - ' || n AS line
FROM status
UNION ALL
SELECT 'daily',
       row_number() OVER (ORDER BY ts DESC, order_status ASC NULLS FIRST),
       strftime(ts, '%Y-%m-%d %H:%M:%S')
         || CASE WHEN millisecond(ts) % 1000 = 0 THEN '' ELSE '.' || lpad(CAST(millisecond(ts) % 1000 AS VARCHAR), 3, '0') END
         || ' - ' || n || ' - ' || coalesce(order_status, 'null')
FROM daily
UNION ALL
SELECT 'monthly',
       row_number() OVER (ORDER BY p DESC NULLS LAST, order_status ASC NULLS FIRST),
       coalesce(p, 'null') || '  ' || sum(n) OVER (PARTITION BY p) || '  (' || coalesce(order_status, 'null') || ',' || n || ')'
FROM monthly
UNION ALL
SELECT 'yearly',
       row_number() OVER (ORDER BY p DESC NULLS LAST, order_status ASC NULLS FIRST),
       coalesce(p, 'null') || '  ' || sum(n) OVER (PARTITION BY p) || '  (' || coalesce(order_status, 'null') || ',' || n || ')'
FROM yearly
