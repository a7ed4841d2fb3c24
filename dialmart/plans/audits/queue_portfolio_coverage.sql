SELECT portfolio_id, queue, count(DISTINCT sale_rec_id) AS records, count(*) FILTER (sale_rec_id IS NULL) AS map_rows,
       CASE WHEN records = 0 THEN 'unused' WHEN map_rows = 0 THEN 'unmapped' ELSE 'mapped' END AS status
FROM (SELECT css_portfolio_id AS portfolio_id, queue, sale_rec_id FROM sales_current
      JOIN calls_current USING (connect_rec_id)
      UNION ALL
      SELECT portfolio_id, queue, NULL FROM queue_portfolio_map)
WHERE portfolio_id IS NOT NULL AND queue IS NOT NULL
GROUP BY portfolio_id, queue
