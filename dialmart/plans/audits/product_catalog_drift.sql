-- uses: typed_sales, typed_product_map
SELECT product_id,
       count(*) FILTER (origin = 'file') AS file_rows,
       count(*) FILTER (origin = 'map') AS map_rows,
       count(DISTINCT sale_rec_id) AS records,
       CASE WHEN file_rows + map_rows = 0 THEN 'unknown'
            WHEN map_rows = 0 THEN 'not_in_map'
            WHEN file_rows = 0 THEN 'not_in_file'
            WHEN count(DISTINCT [core_sale]) FILTER (origin <> 'sale') > 1 THEN 'flag_conflict'
            WHEN count(DISTINCT [prod_name]) FILTER (origin <> 'sale') > 1 THEN 'name_conflict'
            ELSE 'ok' END AS status
FROM (SELECT 'file' AS origin, product_id, core_sale, prod_name FROM product_file
      UNION ALL BY NAME
      SELECT 'map' AS origin, product_id, core_sale, prod_name FROM typed_product_map
      UNION ALL BY NAME
      SELECT 'sale' AS origin, css_product_id AS product_id, sale_rec_id FROM typed_sales WHERE feed = 'current')
WHERE product_id IS NOT NULL
GROUP BY product_id
