-- uses: intake_conformed, payable_targets
SELECT agent, month, core_target, count(*) AS core_sales, list(sold_at ORDER BY sold_at)[core_target] AS reached_at
FROM (SELECT agent, CAST(date_trunc('month', sold_at) AS DATE) AS month, order_id, product_id, min(sold_at) AS sold_at
      FROM intake_conformed
      WHERE product_id IN (SELECT product_id FROM product_file WHERE core_sale = 1)
      GROUP BY ALL)
JOIN payable_targets USING (agent, month)
GROUP BY agent, month, core_target
