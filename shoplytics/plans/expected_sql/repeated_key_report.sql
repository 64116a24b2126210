SELECT 'shop_orders' AS table_name, order_id AS key_value, count(*) AS copies FROM shop_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_items', order_item_id, count(*) FROM order_items GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'products', product_id, count(*) FROM products GROUP BY product_id HAVING count(*) > 1
