-- The measures by which agents with 20 calls or more are segmented.
SELECT agent, count(*) AS calls, count(*) FILTER (records > 0) / count(*) AS conversion, avg(talk) AS avg_talk,
       coalesce(avg(records) FILTER (records > 0), 0) AS avg_records
FROM (SELECT lower(agent_id) AS agent, sum(greatest(talk_seconds, 0)) AS talk,
             (SELECT count(DISTINCT sale_rec_id) FROM sales_current s WHERE s.connect_rec_id = c.connect_rec_id)
                 AS records
      FROM (SELECT DISTINCT * FROM calls_current WHERE connect_rec_id IS NOT NULL) c
      GROUP BY agent, connect_rec_id)
WHERE regexp_full_match(agent, 'x[0-9]{6}')
GROUP BY agent
HAVING calls >= 20
