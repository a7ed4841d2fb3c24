-- uses: commission_runs
SELECT agent, month, f.core_sales AS credited_sales, s.core_sales AS rightful_sales,
       f.commission AS paid, s.commission AS owed, CAST(owed - paid AS DECIMAL(18, 2)) AS adjustment
FROM commission_runs f
JOIN commission_runs s USING (agent, month)
WHERE f.run = 'final' AND s.run = 'single_credit' AND paid <> owed
