-- uses: led_activations
SELECT month,
       CASE grouping(manager, supervisor, handler)
           WHEN 0 THEN 'agent' WHEN 1 THEN 'supervisor' WHEN 3 THEN 'manager' ELSE 'all' END AS level,
       manager, supervisor, handler,
       count(*) FILTER (core_sale = 1) AS core_sales,
       count(*) FILTER (core_sale = 0) AS non_core_sales,
       count(DISTINCT sold_ban) AS accounts
FROM led_activations
GROUP BY month, ROLLUP (manager, supervisor, handler)
