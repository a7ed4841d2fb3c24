-- The merged roster with the columns that the reports read. A new version never ties with another, so needs no key.
-- uses: roster_scd2_merge
SELECT old_key AS agent_roster_key, agent AS agent_id, m.sup_id, m.effective_start_date, m.effective_end_date,
       if(old_key IS NOT NULL, r.lob_start_dt,
          coalesce(max(r.lob_start_dt) OVER same_program,
                   min(m.effective_start_date) FILTER (old_key IS NULL) OVER same_program)) AS lob_start_dt
FROM roster_scd2_merge m
LEFT JOIN agent_roster_scd r ON r.agent_roster_key = old_key
WINDOW same_program AS (PARTITION BY agent, m.program)
