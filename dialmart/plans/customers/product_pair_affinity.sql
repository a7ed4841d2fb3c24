-- uses: sales_activations
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY css_product_id, core_sale) AS baskets
    FROM (SELECT DISTINCT sold_ban, data_dt, css_product_id, core_sale FROM sales_activations)
)
SELECT c.css_product_id AS core_product, a.css_product_id AS add_on_product, count(*) AS both_baskets,
       c.baskets AS core_baskets, a.baskets AS add_on_baskets, count(*) / c.baskets AS attach_rate,
       count(*) / c.baskets / a.baskets * (SELECT count(DISTINCT (sold_ban, data_dt)) FROM held) AS lift
FROM held c JOIN held a USING (sold_ban, data_dt)
WHERE c.core_sale = 1 AND a.core_sale = 0 AND c.css_product_id <> a.css_product_id
GROUP BY c.css_product_id, a.css_product_id, c.baskets, a.baskets
