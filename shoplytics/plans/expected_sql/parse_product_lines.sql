WITH split AS (
  SELECT value, string_split(regexp_replace(value, '\|+$', ''), '|') AS f FROM product_lines
), typed AS (
  SELECT len(f) AS n,
         CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS product_id,
         CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS product_category_id,
         f[3] AS product_name,
         f[4] AS product_description,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[5] AS DECIMAL(18, 2)) END AS product_price,
         f[6] AS product_image
  FROM split
)
SELECT product_id, product_category_id, product_name, product_description, product_price, product_image
FROM typed
WHERE n >= 6 AND product_id IS NOT NULL AND product_category_id IS NOT NULL AND product_price IS NOT NULL
