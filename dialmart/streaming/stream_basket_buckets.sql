-- uses: intake_conformed, tier_one_products
SELECT *, least(product_count, 4) || 'p' AS activation_bucket
FROM (SELECT CAST(sold_at AS DATE) AS data_dt, agent, sold_ban,
             count(DISTINCT (order_id, prod_name_fr)) AS product_count, max(sold_at) AS last_sold_at
      FROM intake_conformed JOIN tier_one_products USING (product_id)
      WHERE core_sale = 1 AND agent IS NOT NULL AND sold_ban IS NOT NULL
      GROUP BY ALL)
