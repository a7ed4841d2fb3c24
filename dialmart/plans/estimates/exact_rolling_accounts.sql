-- The exact numbers of accounts that the daily summaries estimate.
-- uses: booked_sales
WITH bought AS (
    SELECT css_portfolio_id, sale_day, sold_ban, count(*) AS sale_rows
    FROM booked_sales
    WHERE css_portfolio_id IS NOT NULL AND sold_ban IS NOT NULL
    GROUP BY ALL
)
SELECT css_portfolio_id, sale_day AS data_dt, CAST(sum(sale_rows) AS BIGINT) AS sale_rows, count(*) AS accounts_1d,
       (SELECT count(DISTINCT sold_ban) FROM bought b
        WHERE b.css_portfolio_id = d.css_portfolio_id AND d.sale_day - b.sale_day BETWEEN 0 AND 29) AS accounts_30d
FROM bought d
GROUP BY css_portfolio_id, sale_day
