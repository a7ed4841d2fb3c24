-- uses: commission_monthly, roster_versions
SELECT month, supervisor, count(*) AS agents, count(*) FILTER (core_sales >= core_target) AS agents_on_target,
       CAST(sum(core_target) AS BIGINT) AS team_target, CAST(sum(core_sales) AS BIGINT) AS team_sales,
       team_sales / team_target AS attainment, CAST(sum(commission) AS DECIMAL(18, 2)) AS commission_cost
FROM (SELECT c.*, lower(v.sup_id) AS supervisor
      FROM commission_monthly c
      LEFT JOIN roster_versions v ON v.person = c.agent AND v.first_day <= last_day(c.month) AND v.last_day >= c.month
      QUALIFY row_number() OVER (PARTITION BY c.agent, c.month ORDER BY v.precedence) = 1)
GROUP BY month, supervisor
