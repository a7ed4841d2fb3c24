-- uses: booked_sales, all_calls, roster_versions
SELECT s.* EXCLUDE (feed, day_text, phone_text, product_text, order_id, sale_day, leading_day, export_day, due_day)
           REPLACE (s.sale_day AS data_dt),
       s.order_id || s.orig_agent_id || s.sold_ban || s.phone_text || p.prod_name AS core_sales_id,
       p.prod_lob, p.prod_name, p.core_sale, visited.queue, v.agent_roster_key, leg.call_release_code
FROM booked_sales s
LEFT JOIN roster_versions v ON v.person = lower(s.agent_id) AND s.sale_day BETWEEN v.first_day AND v.last_day
LEFT JOIN (SELECT feed, connect_rec_id, queue FROM all_calls GROUP BY ALL) visited
       ON visited.feed = s.feed AND visited.connect_rec_id = s.connect_rec_id
LEFT JOIN all_calls leg ON leg.feed = s.feed AND leg.connect_rec_id = s.connect_rec_id
LEFT JOIN product_file p ON p.product_id = s.css_product_id
LEFT JOIN queue_portfolio_map m ON m.portfolio_id = s.css_portfolio_id AND m.queue = visited.queue
