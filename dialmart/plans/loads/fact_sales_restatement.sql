-- uses: fact_lines, typed_sales
SELECT orig_agent_id, data_dt, css_portfolio_id, queue, call_release_code, tenure_bucket,
       count(DISTINCT load_key) FILTER (core_sale = 1) AS core_sales,
       count(DISTINCT load_key) FILTER (core_sale = 0) AS non_core_sales,
       count(DISTINCT load_key) AS total_loads,
       count(DISTINCT ordering_account) AS core_orders,
       data_dt BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AS restated
FROM fact_lines
JOIN (SELECT sale_rec_id, max(export_day) AS latest FROM typed_sales WHERE feed = 'current' GROUP BY ALL)
     USING (sale_rec_id)
WHERE NOT restated OR export_day IS NOT DISTINCT FROM latest
GROUP BY ALL
