-- uses: fact_sales_daily, dim_calendar
SELECT week_year_key, day_type, css_portfolio_id, tenure_bucket,
       CAST(sum(COLUMNS('^(core_sales|non_core_sales|total_loads|core_orders)$')) AS BIGINT) AS "\0",
       count(DISTINCT orig_agent_id) AS agents, calendar_days, sum(total_loads) / calendar_days AS loads_per_day
FROM fact_sales_daily
JOIN (SELECT date, week_year_key, day_type, count(*) OVER (PARTITION BY week_year_key, day_type) AS calendar_days
      FROM dim_calendar
      WHERE date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30') ON date = data_dt
GROUP BY week_year_key, day_type, css_portfolio_id, tenure_bucket, calendar_days
