-- The products and days to forecast, with what was sold and the mean of the last four known weeks.
-- uses: sales_activations
WITH core AS (FROM sales_activations WHERE core_sale = 1)
SELECT css_product_id, data_dt,
       (SELECT count(*) FROM core WHERE core.css_product_id = p.css_product_id AND core.data_dt = p.data_dt) AS actual,
       baseline
FROM (SELECT css_product_id, count(*) FILTER (data_dt > DATE '2025-09-02' - 28) / 28 AS baseline,
             DATE '2025-09-02' + CAST(unnest(generate_series(1, 28)) AS INT) AS data_dt
      FROM core
      WHERE core.data_dt BETWEEN DATE '2024-07-01' AND DATE '2025-09-02'
      GROUP BY css_product_id) p
