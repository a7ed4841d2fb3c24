-- Roster versions by person, with their last valid day; the least precedence wins an overlap.
SELECT *,
       lower(agent_id) AS person,
       effective_start_date AS first_day,
       effective_end_date - 1 AS last_day,
       row_number() OVER (ORDER BY effective_start_date DESC, agent_roster_key DESC) AS precedence
FROM agent_roster_scd
WHERE agent_id IS NOT NULL AND effective_start_date < effective_end_date
