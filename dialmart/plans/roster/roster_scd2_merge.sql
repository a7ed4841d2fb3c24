WITH winners AS (
    SELECT *, lower(agent_id) AS agent
    FROM roster_changes
    WHERE agent_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY lower(agent_id), effective_date)
)
SELECT agent_roster_key AS old_key, CAST(NULL AS BIGINT) AS change_id, lower(agent_id) AS agent, sup_id, program,
       location,
       effective_start_date,
       if(effective_end_date IS NULL OR effective_end_date > cut, cut, effective_end_date) AS effective_end_date
FROM agent_roster_scd
LEFT JOIN (SELECT agent AS changed, min(effective_date) AS cut FROM winners GROUP BY agent) ON changed = lower(agent_id)
WHERE cut IS NULL OR effective_start_date IS NULL OR effective_start_date < cut
UNION ALL
SELECT NULL, change_id, agent, sup_id, program, location, effective_date,
       (SELECT coalesce(min(n.effective_date), DATE '9999-01-01') FROM winners n
        WHERE n.agent = w.agent AND n.effective_date > w.effective_date)
FROM winners w
WHERE change_type IS DISTINCT FROM 'leave'
