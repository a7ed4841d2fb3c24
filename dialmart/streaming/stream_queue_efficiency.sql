SELECT window_start, queue, count(*) AS legs,
       count(*) FILTER (call_release_code IN (100, 104)) AS successful_legs,
       successful_legs / legs AS success_rate,
       avg(talk_seconds) FILTER (talk_seconds >= 0) AS avg_talk_seconds
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, call_start) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM (SELECT DISTINCT * FROM calls_current WHERE call_start IS NOT NULL))
GROUP BY window_start, queue
