-- uses: fact_sales_daily, typed_sales
SELECT *
FROM fact_sales_daily
JOIN (SELECT leading_day AS data_dt,
             max(CASE WHEN export_day >= DATE '2025-10-01' THEN 3
                      WHEN export_day >= DATE '2025-09-01' THEN 2 ELSE 1 END)
                 AS last_load
      FROM typed_sales
      WHERE feed = 'current'
      GROUP BY leading_day) USING (data_dt)
