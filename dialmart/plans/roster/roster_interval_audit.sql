-- uses: roster_versions
SELECT agent_roster_key, person AS agent, if(first_day < reach, 'overlap', 'gap') AS problem,
       CAST(if(first_day < reach, least(reach, effective_end_date) - first_day, first_day - reach) AS INT) AS days
FROM (SELECT *, max(effective_end_date) OVER (PARTITION BY person ORDER BY first_day, agent_roster_key
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM roster_versions)
WHERE first_day <> reach
UNION ALL
SELECT agent_roster_key, lower(agent_id), if(effective_end_date <= effective_start_date, 'empty', 'null_bound'), NULL
FROM agent_roster_scd ANTI JOIN roster_versions USING (agent_roster_key)
WHERE agent_id IS NOT NULL
