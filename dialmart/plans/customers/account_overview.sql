-- uses: sales_activations
SELECT sold_ban, min(data_dt) AS first_day, max(data_dt) AS last_day, count(*) AS activations,
       count(*) FILTER (core_sale = 1) AS core_sales,
       coalesce(string_agg(DISTINCT prod_lob, '+' ORDER BY prod_lob) FILTER (core_sale = 1), '') AS verticals,
       CAST(count(DISTINCT prod_lob) FILTER (core_sale = 1) AS INT) AS vertical_count,
       CAST(sum(coalesce(monthly_fee, 0)) AS DECIMAL(18, 2)) AS monthly_fees,
       first(agent ORDER BY data_dt, agent) AS first_agent,
       first(agent ORDER BY data_dt DESC, agent) AS last_agent
FROM sales_activations
GROUP BY sold_ban
