-- Successful sales with a complete key; within a key, the least precedence is the activation.
-- uses: booked_sales, all_calls
SELECT *,
       row_number() OVER (ORDER BY data_dt, sale_rec_id, agent, core_sale, css_portfolio_id, css_product_id, handler,
                                   monthly_fee, prod_lob, prod_name, sold_ban, term_months, unit_weight, vendor_id,
                                   order_id) AS precedence
FROM (SELECT s.order_id || s.orig_agent_id || s.sold_ban || s.phone_text || p.prod_name AS core_sales_id,
             s.sale_day AS data_dt, s.sale_rec_id, lower(s.orig_agent_id) AS agent, lower(s.agent_id) AS handler,
             s.sold_ban, s.css_portfolio_id, s.css_product_id, s.vendor_id, s.term_months,
             p.prod_lob, p.prod_name, p.core_sale, p.unit_weight, p.monthly_fee, s.export_day, s.order_id
      FROM booked_sales s
      JOIN product_file p ON p.product_id = s.css_product_id
      SEMI JOIN (FROM all_calls WHERE call_release_code IN (100, 104)) c
             ON c.feed = s.feed AND c.connect_rec_id = s.connect_rec_id)
WHERE core_sales_id IS NOT NULL
