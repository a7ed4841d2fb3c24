WITH rung AS (
    SELECT connect_rec_id, caller_phone, min(call_start) AS began,
           first(lower(agent_id) ORDER BY call_start DESC, lower(agent_id)) AS agent
    FROM calls_current
    WHERE connect_rec_id IS NOT NULL AND call_start IS NOT NULL AND caller_phone <> 1000000000
    GROUP BY ALL
)
SELECT month, agent, count(*) AS calls, count(*) FILTER (repeated) AS repeated_calls,
       repeated_calls / calls AS repeat_rate
FROM (SELECT CAST(date_trunc('month', began) AS DATE) AS month, agent,
             EXISTS (FROM rung n
                     WHERE n.caller_phone = c.caller_phone AND n.began > c.began
                         AND n.began <= c.began + INTERVAL 7 DAY)
                 AS repeated
      FROM rung c)
GROUP BY month, agent
