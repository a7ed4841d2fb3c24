SELECT CAST(call_start AS DATE) AS data_dt, agent_id, queue, count(*) AS legs, count(DISTINCT connect_rec_id) AS calls,
       count(DISTINCT connect_rec_id) FILTER (successful) AS successful_calls,
       count(DISTINCT connect_rec_id) FILTER (successful AND sold) AS selling_calls,
       CAST(sum(greatest(talk_seconds, 0)) + sum(greatest(hold_seconds, 0)) + sum(greatest(wrap_seconds, 0)) AS BIGINT)
           AS handle_seconds,
       handle_seconds / calls AS avg_handle_seconds,
       selling_calls / calls AS conversion_rate
FROM (SELECT DISTINCT *, call_release_code IN (100, 104) AS successful,
             connect_rec_id IN (SELECT connect_rec_id FROM sales_current) AS sold
      FROM calls_current)
WHERE connect_rec_id IS NOT NULL AND call_start >= TIMESTAMP '2025-01-01' AND regexp_full_match(agent_id, 'X[0-9]{6}')
GROUP BY data_dt, agent_id, queue
