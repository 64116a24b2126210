WITH parsed AS (
  WITH split AS (
    SELECT value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM order_lines
  ), typed AS (
    SELECT len(f) AS n,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                THEN TRY_CAST(f[2] AS TIMESTAMP) END AS order_date,
           CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS order_customer_id,
           f[4] AS order_status
    FROM split
  )
  SELECT order_id, order_date, order_customer_id, order_status
  FROM typed
  WHERE n >= 4 AND order_id IS NOT NULL AND order_date IS NOT NULL AND order_customer_id IS NOT NULL
    AND order_status <> ''
), pairs AS (
  SELECT o.order_id, CAST(o.order_date AS DATE) AS order_date, o.order_status,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM parsed o JOIN order_items i ON o.order_id = i.order_item_order_id
)
SELECT order_date, order_status, CAST(sum(amount) AS DOUBLE) AS total_amount, count(DISTINCT order_id) AS total_orders
FROM pairs
GROUP BY order_date, order_status
ORDER BY order_date DESC NULLS LAST, order_status ASC NULLS FIRST, sum(amount) DESC NULLS LAST, total_orders ASC
