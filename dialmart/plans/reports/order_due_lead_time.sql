-- uses: typed_sales
SELECT * EXCLUDE (leads), list_avg(leads) AS mean_days, leads[(len(leads) + 1) // 2] AS median_days,
       leads[(9 * len(leads) + 9) // 10] AS p90_days, leads[-1] AS max_days
FROM (SELECT CAST(date_trunc('month', sale_day) AS DATE) AS month, css_portfolio_id, due_date_driven_by,
             count(*) AS lines, count(*) FILTER (lead < 0) AS backdated,
             list(lead ORDER BY lead) FILTER (lead >= 0) AS leads
      FROM (SELECT DISTINCT sale_rec_id, sale_day, CAST(due_day - sale_day AS INT) AS lead, css_portfolio_id,
                   due_date_driven_by
            FROM typed_sales
            WHERE feed = 'current' AND lead IS NOT NULL)
      GROUP BY ALL)
