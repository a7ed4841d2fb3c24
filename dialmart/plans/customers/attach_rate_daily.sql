-- uses: sales_activations
SELECT data_dt, agent, css_portfolio_id, count(DISTINCT sold_ban) AS core_accounts,
       count(DISTINCT sold_ban) FILTER (core_sale = 0) AS attached_accounts,
       count(*) FILTER (core_sale = 0) AS attached_add_ons,
       attached_accounts / core_accounts AS attach_rate
FROM (FROM sales_activations
      QUALIFY bool_or(core_sale = 1) OVER (PARTITION BY data_dt, agent, css_portfolio_id, sold_ban))
GROUP BY data_dt, agent, css_portfolio_id
