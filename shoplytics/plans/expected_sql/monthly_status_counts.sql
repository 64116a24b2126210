WITH c AS (
  SELECT strftime(epoch_ms(order_date), '%Y-%m') AS period, order_status, count(*) AS order_count
  FROM shop_orders GROUP BY ALL
)
SELECT period, sum(order_count) OVER (PARTITION BY period) :: BIGINT AS period_orders, order_status, order_count
FROM c
ORDER BY period DESC NULLS LAST, order_status ASC NULLS FIRST
