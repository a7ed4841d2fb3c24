-- uses: intake_forms, intake_conformed
SELECT m.message_id, m.received_at, m.vertical,
       CASE WHEN l.message_id IS NOT NULL THEN 'accepted'
            WHEN NOT coalesce(m.vertical IN ('mobility', 'home', 'security', 'health'), false) THEN 'unknown_vertical'
            WHEN m.form IS NULL THEN 'bad_payload'
            ELSE 'no_valid_line' END AS status,
       coalesce(l.line_count, 0) AS accepted_lines,
       CAST(coalesce(l.units, 0) AS BIGINT) AS units,
       m.received_at > l.sold_at + INTERVAL 24 HOUR AS late
FROM intake_forms m
LEFT JOIN (SELECT message_id, sold_at, count(*) AS line_count, sum(quantity) AS units FROM intake_conformed
           GROUP BY ALL) l
       ON l.message_id = m.message_id
