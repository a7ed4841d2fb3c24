-- uses: activation_candidates
SELECT core_sales_id, a.order_id, data_dt, agent, a.sold_ban, css_product_id, prod_lob, core_sale, term_months,
       monthly_fee, cancellation_id, cancelled_on, reason, CAST(cancelled_on - data_dt AS INT) AS days_active
FROM (SELECT DISTINCT ON (core_sales_id) * FROM activation_candidates ORDER BY core_sales_id, precedence) a
LEFT JOIN (FROM cancellations WHERE order_id <> '') c
       ON c.order_id = a.order_id AND c.sold_ban = a.sold_ban AND c.product_id = a.css_product_id
      AND c.cancelled_on >= a.data_dt
QUALIFY row_number() OVER (PARTITION BY core_sales_id ORDER BY cancelled_on, cancellation_id) = 1
