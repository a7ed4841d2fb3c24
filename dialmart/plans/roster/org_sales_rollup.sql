-- uses: month_end_chains, monthly_activations
SELECT month, superior AS leader, count(*) - 1 AS people, count(*) FILTER (depth = 1) AS direct_reports,
       max(depth) AS levels, CAST(coalesce(sum(closed), 0) AS BIGINT) AS core_sales
FROM (SELECT month, person, superior, depth FROM month_end_chains
      UNION
      SELECT month, superior, superior, 0 FROM month_end_chains)
LEFT JOIN (SELECT month, handler AS person, count(*) AS closed FROM monthly_activations WHERE core_sale = 1
           GROUP BY ALL)
     USING (month, person)
GROUP BY month, superior
