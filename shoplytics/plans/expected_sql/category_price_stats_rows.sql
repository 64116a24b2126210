WITH kept AS (
  SELECT product_category_id, CAST(CAST(product_price AS DOUBLE) AS DECIMAL(18, 2)) AS price
  FROM products
  WHERE CAST(CAST(product_price AS DOUBLE) AS DECIMAL(18, 2)) < 100
)
SELECT product_category_id, CAST(max(price) AS DOUBLE) AS max_price, count(*) AS tot_products,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price, CAST(min(price) AS DOUBLE) AS min_price
FROM kept
GROUP BY product_category_id
ORDER BY product_category_id ASC NULLS FIRST
