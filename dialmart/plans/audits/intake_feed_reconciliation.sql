-- uses: intake_conformed, typed_sales
SELECT order_id,
       CASE WHEN booked_day IS NULL THEN 'not_booked'
            WHEN reported_day IS NULL THEN 'not_reported'
            WHEN NOT list_has_all(booked, reported) THEN 'products_differ' END AS status,
       reported_day, booked_day, len(reported) AS reported_products, len(booked) AS booked_products
FROM (SELECT order_id, CAST(min(sold_at) AS DATE) AS reported_day, list_distinct(list(product_id)) AS reported
      FROM intake_conformed
      GROUP BY order_id)
FULL JOIN (SELECT order_id, min(sale_day) AS booked_day, list_distinct(list(css_product_id)) AS booked
           FROM typed_sales
           WHERE feed = 'current' AND sale_day IS NOT NULL AND order_id <> ''
           GROUP BY order_id) USING (order_id)
WHERE status IS NOT NULL AND coalesce(reported_day, booked_day) >= DATE '2025-08-01'
