-- uses: activation_lifecycle
SELECT month, prod_lob, count(*) FILTER (was_open) AS opening, count(*) FILTER (is_added) AS added,
       count(*) FILTER (is_cancelled) AS cancelled, added - cancelled AS net_sales, opening + net_sales AS closing,
       count(*) FILTER (was_open AND is_cancelled) / nullif(opening, 0) AS churn_rate,
       CAST(coalesce(sum(monthly_fee) FILTER (was_open), 0) AS DECIMAL(18, 2)) AS opening_fees,
       CAST(coalesce(sum(monthly_fee) FILTER (is_added), 0) AS DECIMAL(18, 2)) AS added_fees,
       CAST(coalesce(sum(monthly_fee) FILTER (is_cancelled), 0) AS DECIMAL(18, 2)) AS cancelled_fees,
       CAST(opening_fees + added_fees - cancelled_fees AS DECIMAL(18, 2)) AS closing_fees
FROM (SELECT *, data_dt < month AND coalesce(cancelled_on >= month, true) AS was_open,
             date_trunc('month', data_dt) = month AS is_added, date_trunc('month', cancelled_on) = month AS is_cancelled
      FROM activation_lifecycle,
           (SELECT CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-10-01', INTERVAL 1 MONTH)) AS DATE)
                AS month))
GROUP BY month, prod_lob
