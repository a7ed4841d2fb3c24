-- uses: monthly_activations
WITH ranked AS (
    SELECT month, css_portfolio_id, agent, count(*) AS core_sales,
           CAST(rank() OVER (PARTITION BY month, css_portfolio_id ORDER BY count(*) DESC) AS INT) AS place,
           count(*) / sum(count(*)) OVER (PARTITION BY month, css_portfolio_id) AS share
    FROM monthly_activations
    WHERE core_sale = 1 AND css_portfolio_id IS NOT NULL AND regexp_full_match(agent, 'x[0-9]{6}')
    GROUP BY month, css_portfolio_id, agent
)
SELECT r.month, r.css_portfolio_id, r.agent, r.core_sales, r.place, earlier.place AS previous_place, r.share
FROM ranked r
LEFT JOIN ranked earlier
       ON earlier.agent = r.agent AND earlier.css_portfolio_id = r.css_portfolio_id
      AND earlier.month + INTERVAL 1 MONTH = r.month
WHERE r.place <= 10
