-- The product map with its ids read as integers.
SELECT * REPLACE (TRY_CAST(regexp_extract(product_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS product_id)
FROM product_map
