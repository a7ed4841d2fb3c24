-- uses: monthly_activations
WITH bought AS (
    SELECT *, first(prod_lob) OVER (PARTITION BY sold_ban ORDER BY data_dt, prod_lob) AS entry_lob
    FROM monthly_activations
    WHERE core_sale = 1 AND prod_lob IS NOT NULL
),
entered AS (
    SELECT sold_ban, entry_lob, min(month) AS cohort_month, min(month) FILTER (prod_lob <> entry_lob) AS cross_month
    FROM bought
    GROUP BY ALL
)
SELECT cohort_month, entry_lob, months_since, count(*) AS accounts,
       count(*) FILTER (cross_month <= cohort_month + to_months(months_since)) AS crossed,
       crossed / accounts AS cross_rate
FROM (SELECT *, CAST(unnest(range(date_diff('month', cohort_month, DATE '2025-10-01'))) AS INT) AS months_since
      FROM entered)
GROUP BY cohort_month, entry_lob, months_since
