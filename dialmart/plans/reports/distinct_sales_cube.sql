-- uses: sales_activations
SELECT CAST(grouping(quarter_year_label, vendor_id, css_portfolio_id, prod_lob) AS INT) AS rolled_up,
       quarter_year_label, vendor_id, css_portfolio_id, prod_lob,
       count(*) AS activations, count(*) FILTER (core_sale = 1) AS core_sales,
       count(DISTINCT sold_ban) AS accounts, count(DISTINCT agent) AS agents
FROM (SELECT *, 'Q' || quarter(data_dt) || ',' || year(data_dt) AS quarter_year_label FROM sales_activations)
GROUP BY CUBE (quarter_year_label, vendor_id, css_portfolio_id, prod_lob)
HAVING activations > 0
