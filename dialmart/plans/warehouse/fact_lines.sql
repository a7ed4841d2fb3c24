-- Each reportable sale under every queue, successful code, mapped product and tenure that applies.
-- uses: typed_sales, typed_product_map, roster_versions, tenure_steps
SELECT s.orig_agent_id, s.leading_day AS data_dt, s.css_portfolio_id, visited.queue, ended.call_release_code,
       coalesce(t.bucket, 'UNKNOWN') AS tenure_bucket,
       s.product_text, p.prod_name, p.core_sale, s.sale_rec_id, s.export_day,
       s.order_id || s.orig_agent_id || s.sold_ban || s.phone_text || p.prod_name_fr AS load_key,
       if(p.core_sale = 1 AND s.css_portfolio_id IN (192, 193), s.sold_ban, NULL) AS ordering_account
FROM typed_sales s
JOIN (SELECT connect_rec_id, queue FROM calls_current GROUP BY ALL) visited USING (connect_rec_id)
JOIN (SELECT connect_rec_id, call_release_code FROM calls_current WHERE call_release_code IN (100, 104)
      GROUP BY ALL) ended
     USING (connect_rec_id)
LEFT JOIN typed_product_map p ON p.product_id = s.css_product_id
LEFT JOIN roster_versions v ON v.person = lower(s.agent_id) AND s.leading_day BETWEEN v.first_day AND v.last_day
LEFT JOIN tenure_steps t ON s.leading_day - v.lob_start_dt BETWEEN t.least_days AND t.most_days
WHERE s.feed = 'current' AND s.leading_day >= DATE '2025-01-01' AND s.vendor_id = 2
  AND regexp_full_match(s.agent_id, 'X[0-9]{6}')
