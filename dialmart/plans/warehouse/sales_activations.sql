-- uses: activation_candidates
SELECT DISTINCT ON (core_sales_id) * EXCLUDE (export_day, order_id, precedence)
FROM activation_candidates
ORDER BY core_sales_id, precedence
