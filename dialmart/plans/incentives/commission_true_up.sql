-- uses: commission_runs
SELECT agent, month,
       max(core_sales) FILTER (run = 'closed') AS closed_sales, max(core_sales) FILTER (run = 'final') AS final_sales,
       max(core_target) FILTER (run = 'closed') AS closed_target,
       max(core_target) FILTER (run = 'final') AS final_target,
       coalesce(max(commission) FILTER (run = 'closed'), 0) AS paid,
       coalesce(max(commission) FILTER (run = 'final'), 0) AS owed,
       CAST(owed - paid AS DECIMAL(18, 2)) AS adjustment
FROM commission_runs
WHERE month <= DATE '2025-08-01'
GROUP BY agent, month
HAVING paid <> owed
