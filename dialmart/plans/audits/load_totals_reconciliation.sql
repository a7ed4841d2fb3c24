-- uses: fact_sales_daily, product_breakdown_daily
SELECT f.*, b.breakdown_loads, f.fact_loads - b.breakdown_loads AS difference
FROM (SELECT orig_agent_id, data_dt, CAST(sum(total_loads) AS BIGINT) AS fact_loads,
             CAST(sum(total_loads - core_sales - non_core_sales) AS BIGINT) AS flag_gap,
             count(DISTINCT tenure_bucket) AS tenure_buckets
      FROM fact_sales_daily
      GROUP BY ALL) f
JOIN (SELECT orig_agent_id, data_dt, CAST(sum(total_loads) AS BIGINT) AS breakdown_loads
      FROM product_breakdown_daily
      GROUP BY ALL) b ON b.data_dt = f.data_dt AND b.orig_agent_id IS NOT DISTINCT FROM f.orig_agent_id
WHERE difference <> 0
