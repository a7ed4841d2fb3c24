-- uses: monthly_activations
SELECT paying AS month, prod_lob, count(*) AS contracts, CAST(sum(monthly_fee) AS DECIMAL(18, 2)) AS revenue,
       count(*) FILTER (payment = 1) AS starting, count(*) FILTER (payment = term_months) AS ending,
       CAST(sum(if(payment = term_months, monthly_fee, 0)) AS DECIMAL(18, 2)) AS ending_revenue
FROM (SELECT *, date_diff('month', month, paying) + 1 AS payment
      FROM (SELECT month, prod_lob, monthly_fee, term_months,
                   CAST(unnest(generate_series(DATE '2024-07-01', DATE '2031-12-01', INTERVAL 1 MONTH)) AS DATE)
                       AS paying
            FROM monthly_activations))
WHERE monthly_fee IS NOT NULL AND payment BETWEEN 1 AND term_months
GROUP BY paying, prod_lob
