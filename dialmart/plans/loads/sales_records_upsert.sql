-- uses: readable_days
SELECT s.*
FROM sales_current s
LEFT JOIN readable_days exported ON exported.text = s.file_export_dt
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_rec_id
    ORDER BY exported.day DESC, agent_id DESC, ban DESC, connect_rec_id DESC, cons_id DESC, css_portfolio_id DESC,
             css_product_id DESC, data_dt DESC, due_date DESC, due_date_driven_by DESC, ffh_order_id DESC,
             file_export_dt DESC, miscnum1 DESC, miscnum2 DESC, miscvar1 DESC, miscvar2 DESC, orig_agent_id DESC,
             phone1 DESC, referred DESC, sold_ban DESC, sold_phone_num DESC, term_months DESC, vendor_id DESC,
             wls_order_id DESC, wls_soc_code DESC)
