-- uses: led_activations
SELECT program, CAST(least((data_dt - lob_start_dt) // 7, 26) AS INT) AS tenure_week,
       count(DISTINCT handler) AS agents,
       count(DISTINCT (handler, data_dt)) AS selling_days,
       count(*) FILTER (core_sale = 1) AS core_sales,
       core_sales / selling_days AS core_per_day
FROM led_activations
WHERE data_dt >= lob_start_dt
GROUP BY program, tenure_week
