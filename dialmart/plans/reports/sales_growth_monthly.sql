-- uses: monthly_activations
WITH months AS (
    SELECT month, vendor_id, prod_lob, CAST(json_array(vendor_id, prod_lob) AS VARCHAR) AS series,
           count(*) AS core_sales
    FROM monthly_activations
    WHERE core_sale = 1
    GROUP BY ALL
)
SELECT m.* EXCLUDE (series), coalesce(p.core_sales, 0) AS previous_month, coalesce(y.core_sales, 0) AS previous_year,
       (m.core_sales - p.core_sales) / p.core_sales AS month_growth,
       (m.core_sales - y.core_sales) / y.core_sales AS year_growth
FROM months m
LEFT JOIN months p ON p.series = m.series AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.series = m.series AND y.month = m.month - INTERVAL 1 YEAR
