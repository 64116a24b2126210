WITH pairs AS (
  SELECT strftime(epoch_ms(o.order_date), '%Y-%m') AS order_month,
         strftime(epoch_ms(greatest(o.exported_at, i.exported_at)), '%Y-%m') AS known_month,
         CAST(CAST(i.order_item_subtotal AS DOUBLE) AS DECIMAL(18, 2)) AS amount
  FROM order_feed o JOIN item_feed i ON o.order_id = i.order_item_order_id
), months AS (
  SELECT order_month, known_month, sum(amount) AS added FROM pairs GROUP BY ALL
)
SELECT m.order_month, m.known_month, CAST(m.added AS DOUBLE) AS added_amount, CAST(sum(e.added) AS DOUBLE) AS known_amount
FROM months m JOIN months e ON m.order_month IS NOT DISTINCT FROM e.order_month AND e.known_month <= m.known_month
GROUP BY m.order_month, m.known_month, m.added
