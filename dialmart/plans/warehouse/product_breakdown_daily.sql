-- uses: fact_lines
SELECT *, core_sales + non_core_sales AS total_loads
FROM (SELECT orig_agent_id, data_dt, css_portfolio_id, queue, call_release_code, product_text AS css_product_id,
             prod_name,
             count(DISTINCT load_key) FILTER (core_sale = 1) AS core_sales,
             count(DISTINCT load_key) FILTER (core_sale = 0) AS non_core_sales,
             count(DISTINCT ordering_account) AS core_order
      FROM fact_lines
      GROUP BY ALL)
