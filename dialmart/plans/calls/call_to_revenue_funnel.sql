-- uses: typed_sales
SELECT month, queue, count(*) AS calls, count(*) FILTER (successful) AS successful_calls,
       count(s.connect_rec_id) AS selling_calls, count(*) FILTER (core) AS core_calls,
       CAST(coalesce(sum(fees), 0) AS DECIMAL(18, 2)) AS revenue, CAST(revenue AS DOUBLE) / calls AS revenue_per_call
FROM (SELECT connect_rec_id, CAST(date_trunc('month', min(call_start)) AS DATE) AS month,
             first(queue ORDER BY call_start, queue) AS queue, bool_or(call_release_code IN (100, 104)) AS successful
      FROM calls_current
      WHERE connect_rec_id IS NOT NULL
      GROUP BY connect_rec_id) c
LEFT JOIN (SELECT connect_rec_id, bool_or(core) AS core, sum(fee) AS fees
           FROM (SELECT connect_rec_id, css_product_id, bool_or(core_sale = 1) AS core, max(monthly_fee) AS fee
                 FROM typed_sales LEFT JOIN product_file ON product_id = css_product_id
                 WHERE feed = 'current'
                 GROUP BY ALL)
           GROUP BY ALL) s ON s.connect_rec_id = if(successful, c.connect_rec_id, NULL)
WHERE month IS NOT NULL
GROUP BY month, queue
