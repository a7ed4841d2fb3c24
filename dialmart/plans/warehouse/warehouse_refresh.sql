-- uses: sales_unified, penetration_buckets, fact_sales_daily, product_breakdown_daily, dim_calendar, dim_agent_roster
SELECT 'sales_unified' AS table_name, count(*) AS row_count, count(DISTINCT data_dt) AS days,
       min(data_dt) AS first_day, max(data_dt) AS last_day
FROM sales_unified
UNION ALL
SELECT 'penetration_buckets', count(*), count(DISTINCT data_dt), min(data_dt), max(data_dt) FROM penetration_buckets
UNION ALL
SELECT 'fact_sales_daily', count(*), count(DISTINCT data_dt), min(data_dt), max(data_dt) FROM fact_sales_daily
UNION ALL
SELECT 'product_breakdown_daily', count(*), count(DISTINCT data_dt), min(data_dt), max(data_dt)
FROM product_breakdown_daily
UNION ALL
SELECT 'dim_calendar', count(*), count(DISTINCT date), min(date), max(date) FROM dim_calendar
UNION ALL
SELECT 'dim_agent_roster', count(*), NULL, NULL, NULL FROM dim_agent_roster
