-- A period opens with a version that no earlier-starting version of its assignment reaches.
-- uses: roster_versions
WITH versions AS (
    SELECT *, CAST(json_array(person, lower(sup_id), lower(mgr_id), program, location) AS VARCHAR) AS assignment
    FROM roster_versions
),
openings AS (
    SELECT DISTINCT assignment, first_day AS opened
    FROM versions v
    WHERE NOT EXISTS (FROM versions e
                      WHERE e.assignment = v.assignment AND e.first_day < v.first_day
                          AND e.effective_end_date >= v.first_day)
)
SELECT min(agent_roster_key) AS first_key, person AS agent, lower(sup_id) AS supervisor, lower(mgr_id) AS manager,
       program, location, opened AS effective_start_date, max(effective_end_date) AS effective_end_date,
       count(*) AS versions
FROM versions v ASOF JOIN openings o ON o.assignment = v.assignment AND v.first_day >= o.opened
GROUP BY ALL
