-- uses: activation_lifecycle
WITH aged AS (
    SELECT prod_lob, term_months, coalesce(cancelled_on <= DATE '2025-10-31', false) AS ended,
           CAST(if(ended, days_active, DATE '2025-10-31' - data_dt) AS INT) AS age
    FROM activation_lifecycle
    WHERE core_sale = 1 AND data_dt <= DATE '2025-10-31'
)
SELECT *, product(1 - cancelled / at_risk) OVER (PARTITION BY prod_lob, term_months ORDER BY age_days) AS survival
FROM (SELECT e.prod_lob, e.term_months, e.age AS age_days, count(*) AS at_risk,
             count(*) FILTER (a.ended AND a.age = e.age) AS cancelled
      FROM (SELECT DISTINCT * FROM aged WHERE ended) e
      JOIN aged a ON a.prod_lob IS NOT DISTINCT FROM e.prod_lob AND a.term_months IS NOT DISTINCT FROM e.term_months
                 AND a.age >= e.age
      GROUP BY ALL)
