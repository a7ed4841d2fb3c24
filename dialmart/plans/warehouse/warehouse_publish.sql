-- uses: fact_sales_daily, product_breakdown_daily, dim_agent_roster, executive_overview_monthly
WITH counted AS (
    SELECT 'fact_sales_daily' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM fact_sales_daily)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'product_breakdown_daily' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM product_breakdown_daily)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'dim_agent_roster' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM dim_agent_roster)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'executive_overview_monthly' AS table_name, *
    FROM (UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM executive_overview_monthly)
          ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value[1] AS row_count, value[1] - value[2] AS null_count,
       if(name = 'revenue_share', NULL, value[3]) AS distinct_count
FROM counted
