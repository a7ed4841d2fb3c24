-- uses: typed_sales, roster_versions, tenure_steps
SELECT CAST(s.sale_rec_id AS BIGINT) AS sale_rec_id, s.sale_day AS data_dt, s.agent_id,
       count(v.person) OVER (PARTITION BY s.position) AS versions, v.agent_roster_key,
       v.sup_id AS supervisor_id, v.sup_first_name || ' ' || v.sup_last_name AS supervisor_full_name,
       v.mgr_id AS manager_id, v.mgr_first_name || ' ' || v.mgr_last_name AS manager_full_name,
       coalesce(bucket, 'UNKNOWN') AS tenure_bucket
FROM (SELECT *, row_number() OVER () AS position FROM typed_sales WHERE feed = 'current' AND sale_day IS NOT NULL) s
LEFT JOIN roster_versions v ON v.person = lower(s.agent_id) AND s.sale_day BETWEEN v.first_day AND v.last_day
LEFT JOIN tenure_steps ON s.sale_day - v.lob_start_dt BETWEEN least_days AND most_days
QUALIFY row_number() OVER (PARTITION BY s.position ORDER BY v.precedence) = 1
