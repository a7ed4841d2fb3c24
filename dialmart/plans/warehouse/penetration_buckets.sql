-- uses: sales_unified, tier_one_products
SELECT r.sup_first_name || ' ' || r.sup_last_name AS flm_name,
       basket.*,
       ['Other', '1p', '2p', '3p', '4p'][least(product_count, 4) + 1] AS activation_bucket,
       1 AS sale_flag
FROM (SELECT u.agent_roster_key, u.agent_id, u.data_dt, u.sold_ban, u.css_portfolio_id,
             count(DISTINCT t.prod_name_fr || u.ffh_order_id) AS product_count
      FROM sales_unified u
      JOIN tier_one_products t ON t.product_id = u.css_product_id
      WHERE u.core_sale = 1 AND u.call_release_code IN (100, 104)
      GROUP BY ALL) basket
JOIN agent_roster_scd r USING (agent_roster_key)
