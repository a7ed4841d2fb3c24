-- uses: typed_sales
SELECT order_id, sold_ban, css_product_id,
       count(DISTINCT lower(orig_agent_id)) AS agents,
       count(DISTINCT sale_rec_id) AS records,
       first(lower(orig_agent_id) ORDER BY sale_day, lower(orig_agent_id)) AS first_agent,
       min(sale_day) AS first_day,
       max(sale_day) AS last_day
FROM typed_sales
WHERE feed = 'current' AND sale_day IS NOT NULL AND order_id <> '' AND css_product_id IS NOT NULL
  AND sold_ban IS NOT NULL AND orig_agent_id IS NOT NULL
GROUP BY ALL
HAVING agents > 1
