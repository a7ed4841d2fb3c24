SELECT month, entry_queue, closing_queue, count(*) AS calls, count(*) FILTER (starts > 1) AS transferred_calls,
       count(*) FILTER (connect_rec_id IN (SELECT connect_rec_id FROM sales_current)) AS selling_calls,
       selling_calls / calls AS conversion_rate
FROM (SELECT connect_rec_id, CAST(date_trunc('month', min(call_start)) AS DATE) AS month,
             first(queue ORDER BY call_start, queue) AS entry_queue,
             last(queue ORDER BY call_start, queue) AS closing_queue,
             count(DISTINCT call_start) AS starts
      FROM calls_current
      WHERE connect_rec_id IS NOT NULL AND call_start IS NOT NULL
      GROUP BY connect_rec_id)
GROUP BY month, entry_queue, closing_queue
