-- Sets grow by one name at a time, in alphabetical order, for as long as enough orders hold them.
-- uses: typed_sales, typed_product_map
WITH RECURSIVE items AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS order_size, count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, prod_name_fr AS item
          FROM typed_sales JOIN typed_product_map ON product_id = css_product_id
          WHERE feed = 'current' AND order_id <> '' AND prod_name_fr IS NOT NULL)
),
sets AS (
    SELECT order_id, order_size, all_orders, [item] AS names FROM items
    UNION ALL
    SELECT order_id, s.order_size, s.all_orders, list_append(names, item)
    FROM sets s JOIN items USING (order_id)
    WHERE item > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, item) * 1000 >= greatest(5000, s.all_orders)
)
SELECT array_to_string(names, ' + ') AS bundle, CAST(len(names) AS INT) AS item_count, count(*) AS orders,
       count(*) FILTER (order_size = len(names)) AS exact_orders, count(*) / all_orders AS support
FROM sets
WHERE len(names) > 1
GROUP BY names, all_orders
