-- uses: monthly_activations
SELECT *, CAST(new_revenue AS DOUBLE) / nullif(max(new_revenue) FILTER (is_total) OVER (PARTITION BY month), 0)
              AS revenue_share
FROM (SELECT month, grouping(prod_lob) = 1 AS is_total, prod_lob, strftime(month, '%B-%Y') AS month_year_label,
             count(*) AS activations, count(*) FILTER (core_sale = 1) AS core_sales,
             count(DISTINCT sold_ban) AS accounts, count(DISTINCT agent) AS agents,
             CAST(sum(coalesce(unit_weight, 0)) AS DECIMAL(18, 2)) AS units,
             CAST(sum(coalesce(monthly_fee, 0)) AS DECIMAL(18, 2)) AS new_revenue
      FROM monthly_activations
      GROUP BY month, ROLLUP (prod_lob))
