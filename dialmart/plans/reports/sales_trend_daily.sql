-- uses: sales_activations
SELECT css_product_id, data_dt, activations,
       if(row_number() OVER days >= 7, avg(activations) OVER (days ROWS 6 PRECEDING), NULL) AS avg_7d,
       if(row_number() OVER days >= 28, avg(activations) OVER (days ROWS 27 PRECEDING), NULL) AS avg_28d,
       CAST(sum(activations) OVER (days ROWS day(data_dt) - 1 PRECEDING) AS BIGINT) AS month_to_date,
       lag(activations, 7) OVER days AS week_ago
FROM (SELECT css_product_id, data_dt, count(core_sales_id) AS activations
      FROM (SELECT css_product_id,
                   CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-09-30', INTERVAL 1 DAY)) AS DATE)
                       AS data_dt
            FROM (SELECT DISTINCT css_product_id FROM sales_activations
                  WHERE data_dt BETWEEN DATE '2024-07-01' AND DATE '2025-09-30'))
      LEFT JOIN sales_activations USING (css_product_id, data_dt)
      GROUP BY ALL)
WINDOW days AS (PARTITION BY css_product_id ORDER BY data_dt)
