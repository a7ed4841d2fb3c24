-- Every handle time of each queue and month.
-- uses: all_calls
SELECT CAST(date_trunc('month', call_start) AS DATE) AS month, queue,
       list(CAST(talk_seconds AS BIGINT) + greatest(hold_seconds, 0) + greatest(wrap_seconds, 0)) AS seconds
FROM all_calls
WHERE talk_seconds >= 0 AND (feed = 'current') = (call_start >= TIMESTAMP '2025-04-01')
GROUP BY ALL
