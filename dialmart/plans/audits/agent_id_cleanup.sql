SELECT raw_id, uses,
       'X' || nullif(regexp_extract(bare, '^[xX]?([0-9]{6})$', 1), '') AS clean_id,
       CASE WHEN regexp_full_match(bare, '[sS][yY][sS]') THEN 'system'
            WHEN clean_id = raw_id THEN 'valid'
            WHEN clean_id IS NOT NULL THEN 'repaired'
            ELSE 'invalid' END AS status,
       coalesce(lower(clean_id) IN (SELECT lower(agent_id) FROM agent_roster_scd), false) AS in_roster
FROM (SELECT raw_id, regexp_replace(raw_id, '[ \t\r\n-]', '', 'g') AS bare, count(*) AS uses
      FROM (SELECT unnest([agent_id, orig_agent_id]) AS raw_id FROM sales_legacy
            UNION ALL
            SELECT unnest([agent_id, orig_agent_id]) FROM sales_current)
      WHERE raw_id IS NOT NULL
      GROUP BY raw_id)
