WITH split AS (
  SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM order_lines
), typed AS (
  SELECT len(f) AS n, f[2] AS date_text,
         CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
              THEN TRY_CAST(f[2] AS TIMESTAMP) END AS order_date,
         CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS order_customer_id,
         f[4] AS order_status
  FROM split
), valid AS (
  SELECT date_text, order_status FROM typed
  WHERE n >= 4 AND order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
    AND order_status <> ''
), status AS (
  SELECT order_status, count(*) AS n FROM valid GROUP BY ALL
), daily AS (
  SELECT date_text AS d, order_status, count(*) AS n FROM valid WHERE starts_with(date_text, '2014-07-') GROUP BY ALL
), monthly AS (
  SELECT substr(date_text, 1, 7) AS p, order_status, count(*) AS n FROM valid GROUP BY ALL
), yearly AS (
  SELECT substr(date_text, 1, 4) AS p, order_status, count(*) AS n FROM valid GROUP BY ALL
)
SELECT 'status' AS report, row_number() OVER (ORDER BY n DESC, order_status) AS line_no, order_status || ' - ' || n AS line
FROM status
UNION ALL
SELECT 'daily', row_number() OVER (ORDER BY d DESC, order_status), d || ' - ' || n || ' - ' || order_status
FROM daily
UNION ALL
SELECT 'monthly', row_number() OVER (ORDER BY p DESC, order_status),
       p || '  ' || sum(n) OVER (PARTITION BY p) || '  (' || order_status || ',' || n || ')'
FROM monthly
UNION ALL
SELECT 'yearly', row_number() OVER (ORDER BY p DESC, order_status),
       p || '  ' || sum(n) OVER (PARTITION BY p) || '  (' || order_status || ',' || n || ')'
FROM yearly
