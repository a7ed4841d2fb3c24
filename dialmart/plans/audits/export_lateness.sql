-- uses: typed_sales
SELECT feed, month, count(*) AS records, count(*) FILTER (lag > 1) AS late_records,
       count(*) FILTER (exports > 1) AS re_exported,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag,
       max(lag) AS max_lag
FROM (SELECT feed, sale_rec_id, CAST(date_trunc('month', min(sale_day)) AS DATE) AS month,
             CAST(min(export_day) - min(sale_day) AS INT) AS lag, count(DISTINCT export_day) AS exports
      FROM typed_sales
      WHERE sale_day IS NOT NULL AND export_day IS NOT NULL
      GROUP BY feed, sale_rec_id)
GROUP BY feed, month
