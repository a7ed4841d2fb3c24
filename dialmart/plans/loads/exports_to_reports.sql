-- reads: sales_records_upsert as sales_current, merged_roster as agent_roster_scd
-- uses: fact_sales_daily, executive_overview_monthly, commission_monthly, team_target_attainment
SELECT month, coalesce(fact_rows, 0) AS fact_rows, CAST(coalesce(loads, 0) AS BIGINT) AS fact_loads,
       CAST(coalesce(vet, 0) AS BIGINT) AS vet_loads, coalesce(activations, 0) AS activations,
       CAST(coalesce(new_revenue, 0) AS DECIMAL(18, 2)) AS new_revenue,
       CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS commission, coalesce(teams, 0) AS teams,
       coalesce(on_target, 0) AS teams_on_target
FROM (SELECT CAST(date_trunc('month', data_dt) AS DATE) AS month, count(*) AS fact_rows, sum(total_loads) AS loads,
             sum(total_loads) FILTER (tenure_bucket = 'VET') AS vet
      FROM fact_sales_daily GROUP BY ALL)
FULL JOIN (SELECT month, activations, new_revenue FROM executive_overview_monthly WHERE is_total) USING (month)
FULL JOIN (SELECT month, sum(commission) AS paid FROM commission_monthly GROUP BY ALL) USING (month)
FULL JOIN (SELECT month, count(*) AS teams, count(*) FILTER (team_sales >= team_target) AS on_target
           FROM team_target_attainment GROUP BY ALL) USING (month)
