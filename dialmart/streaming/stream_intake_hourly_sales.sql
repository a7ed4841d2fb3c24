-- uses: intake_forms, intake_conformed
SELECT hour_start, vertical,
       count(DISTINCT order_id) FILTER (NOT late) AS orders,
       count(*) FILTER (NOT late AND copy = 1) AS lines,
       CAST(coalesce(sum(quantity) FILTER (NOT late AND copy = 1), 0) AS BIGINT) AS units,
       count(DISTINCT message_id) FILTER (late) AS late_messages
FROM (SELECT *, row_number() OVER (PARTITION BY hour_start, vertical, late, order_id, line_no ORDER BY quantity DESC)
             AS copy
      FROM (SELECT l.*, date_trunc('hour', sold_at) AS hour_start, received_at > sold_at + INTERVAL 24 HOUR AS late
            FROM intake_conformed l JOIN intake_forms USING (message_id)))
GROUP BY ALL
