-- uses: monthly_activations
SELECT core_sales_id, agent, month, sale_rec_id, data_dt,
       CAST(row_number() OVER (PARTITION BY agent, month ORDER BY sha256(core_sales_id)) AS INT) AS pick,
       count(*) OVER (PARTITION BY agent, month) AS stratum_size,
       stratum_size / least(stratum_size, 3) AS weight
FROM monthly_activations
WHERE core_sale = 1
QUALIFY pick <= 3
