-- Every row of both feeds, with its day, dates and numbers read strictly.
-- uses: readable_days
WITH both_feeds AS (
    SELECT * REPLACE (CAST(sale_rec_id AS VARCHAR) AS sale_rec_id),
           'legacy' AS feed,
           split_part(data_dt, ':', 1) AS day_text,
           CAST(sold_phone_num AS VARCHAR) AS phone_text,
           CAST(css_product_id AS VARCHAR) AS product_text
    FROM sales_legacy
    UNION ALL BY NAME
    SELECT * REPLACE (
               CAST(sale_rec_id AS VARCHAR) AS sale_rec_id,
               TRY_CAST(regexp_extract(css_product_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS css_product_id,
               TRY_CAST(regexp_extract(vendor_id, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS vendor_id,
               TRY_CAST(regexp_extract(phone1, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS phone1,
               TRY_CAST(regexp_extract(sold_phone_num, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS sold_phone_num),
           'current' AS feed,
           split_part(data_dt, ' ', 1) AS day_text,
           sales_current.sold_phone_num AS phone_text,
           sales_current.css_product_id AS product_text
    FROM sales_current
)
SELECT s.*,
       coalesce(wls_order_id, ffh_order_id) AS order_id,
       sold.day AS sale_day,
       head.day AS leading_day,
       exported.day AS export_day,
       due.day AS due_day
FROM both_feeds s
LEFT JOIN readable_days sold ON sold.text = s.day_text
LEFT JOIN readable_days head ON head.text = left(s.data_dt, 10)
LEFT JOIN readable_days exported ON exported.text = s.file_export_dt
LEFT JOIN readable_days due ON due.text = s.due_date
