-- uses: fact_sales_daily
SELECT * FROM fact_sales_daily
