SELECT agent_roster_key, agent_id, first_name || ' ' || last_name AS agent_full_name,
       sup_id AS supervisor_id, sup_first_name || ' ' || sup_last_name AS supervisor_full_name,
       mgr_id AS manager_id, mgr_first_name || ' ' || mgr_last_name AS manager_full_name,
       program, location, effective_start_date, effective_end_date
FROM agent_roster_scd
WHERE regexp_full_match(agent_id, 'X[0-9]{6}')
