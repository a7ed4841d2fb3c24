-- uses: monthly_activations
SELECT month, agent, activations, CAST(coalesce(COLUMNS('.*_units'), 0) AS DECIMAL(18, 2)) AS "\0", unweighted
FROM (SELECT month, agent, count(*) AS activations,
             sum(unit_weight) FILTER (prod_lob = 'WLS') AS mobility_units,
             sum(unit_weight) FILTER (prod_lob = 'FFH') AS home_units,
             sum(unit_weight) FILTER (prod_lob = 'SHS') AS security_units,
             sum(unit_weight) FILTER (prod_lob = 'HLT') AS health_units,
             sum(unit_weight) FILTER (coalesce(prod_lob, '') NOT IN ('WLS', 'FFH', 'SHS', 'HLT')) AS other_units,
             sum(unit_weight) AS total_units,
             count(*) - count(unit_weight) AS unweighted
      FROM monthly_activations
      GROUP BY month, agent)
