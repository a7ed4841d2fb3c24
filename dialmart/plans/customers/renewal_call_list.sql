-- uses: sales_activations
WITH core AS (
    SELECT *, CAST(data_dt + to_months(if(term_months BETWEEN 1 AND 100000, term_months, NULL)) AS DATE) AS expiry
    FROM sales_activations
    WHERE core_sale = 1 AND data_dt <= DATE '2025-09-30'
)
SELECT *
FROM (SELECT sold_ban, prod_lob, count(*) AS contracts,
             CAST(coalesce(sum(monthly_fee), 0) AS DECIMAL(18, 2)) AS monthly_fees, min(expiry) AS first_expiry,
             (SELECT max(data_dt) FROM core o
              WHERE o.sold_ban = c.sold_ban AND o.prod_lob IS NOT DISTINCT FROM c.prod_lob)
                 AS last_bought
      FROM core c
      WHERE expiry - DATE '2025-09-30' BETWEEN 1 AND 90
      GROUP BY sold_ban, prod_lob)
WHERE DATE '2025-09-30' - last_bought >= 90
