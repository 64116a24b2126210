SELECT order_status, count(*) AS order_count
FROM shop_orders
GROUP BY order_status
ORDER BY order_count DESC, order_status ASC NULLS FIRST
