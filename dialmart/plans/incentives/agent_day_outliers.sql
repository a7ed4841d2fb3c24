-- uses: sales_activations
WITH days AS (SELECT agent, data_dt, count(*) AS core_sales FROM sales_activations WHERE core_sale = 1 GROUP BY ALL)
SELECT d.agent, d.data_dt, d.core_sales, count(*) AS history_days,
       list(h.core_sales ORDER BY h.core_sales)[(count(*) + 1) // 2] AS usual_sales,
       d.core_sales / usual_sales AS ratio
FROM days d JOIN days h ON h.agent = d.agent AND d.data_dt - h.data_dt BETWEEN 1 AND 56
GROUP BY d.agent, d.data_dt, d.core_sales
HAVING history_days >= 5 AND d.core_sales >= 8 AND d.core_sales > 4 * usual_sales
