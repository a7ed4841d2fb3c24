-- Every basket with a core product, with whether it took an add-on.
-- uses: sales_activations
SELECT sold_ban, data_dt, agent, CAST(count(*) FILTER (core_sale = 0) > 0 AS INT) AS attached
FROM sales_activations
GROUP BY sold_ban, data_dt, agent
HAVING bool_or(core_sale = 1)
