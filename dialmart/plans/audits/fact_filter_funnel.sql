-- uses: typed_sales, typed_product_map
SELECT month, outcome, count(*) AS sale_rows, count(DISTINCT sale_rec_id) AS records
FROM (SELECT sale_rec_id, CAST(date_trunc('month', leading_day) AS DATE) AS month,
             CASE WHEN leading_day IS NULL THEN 'bad_day'
                  WHEN leading_day < DATE '2025-01-01' THEN 'too_early'
                  WHEN vendor_id IS DISTINCT FROM 2 THEN 'other_vendor'
                  WHEN agent_id = 'SYS' THEN 'system_agent'
                  WHEN NOT regexp_full_match(coalesce(agent_id, ''), 'X[0-9]{6}') THEN 'invalid_agent'
                  WHEN NOT EXISTS (FROM calls_current c WHERE c.connect_rec_id = s.connect_rec_id) THEN 'no_call'
                  WHEN NOT EXISTS (FROM calls_current c
                                   WHERE c.connect_rec_id = s.connect_rec_id AND call_release_code IN (100, 104))
                      THEN 'unsuccessful_call'
                  WHEN NOT EXISTS (FROM typed_product_map WHERE product_id = s.css_product_id
                      AND prod_name_fr IS NOT NULL)
                      THEN 'unmapped_product'
                  WHEN order_id || orig_agent_id || sold_ban || phone_text IS NULL THEN 'incomplete_key'
                  ELSE 'counted' END AS outcome
      FROM typed_sales s
      WHERE feed = 'current')
GROUP BY ALL
