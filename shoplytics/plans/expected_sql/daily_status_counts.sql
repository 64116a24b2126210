WITH o AS (
  SELECT epoch_ms(order_date) AS order_date, order_status FROM shop_orders
  WHERE strftime(epoch_ms(order_date), '%Y-%m') = '2014-07'
), c AS (
  SELECT order_date, order_status, count(*) AS order_count FROM o GROUP BY ALL
)
SELECT order_date, sum(order_count) OVER (PARTITION BY order_date) :: BIGINT AS period_orders, order_status, order_count
FROM c
ORDER BY order_date DESC, order_status ASC NULLS FIRST
