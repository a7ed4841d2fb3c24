-- uses: fact_lines
SELECT orig_agent_id, data_dt, css_portfolio_id, queue, call_release_code, tenure_bucket,
       count(DISTINCT load_key) FILTER (core_sale = 1) AS core_sales,
       count(DISTINCT load_key) FILTER (core_sale = 0) AS non_core_sales,
       count(DISTINCT load_key) AS total_loads,
       count(DISTINCT ordering_account) AS core_orders
FROM fact_lines
GROUP BY ALL
