-- Activations with the first day of their month.
-- uses: sales_activations
SELECT *, CAST(date_trunc('month', data_dt) AS DATE) AS month FROM sales_activations
