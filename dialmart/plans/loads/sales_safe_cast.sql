-- uses: readable_days
WITH delivered AS (
    SELECT 'legacy' AS feed, sale_rec_id, split_part(data_dt, ':', 1) AS day_text, due_date, file_export_dt,
           [css_product_id, vendor_id, phone1, sold_phone_num] AS numbers,
           CAST(numbers AS VARCHAR[]) AS texts
    FROM sales_legacy
    UNION ALL BY NAME
    SELECT 'current' AS feed, CAST(sale_rec_id AS VARCHAR) AS sale_rec_id, split_part(data_dt, ' ', 1) AS day_text,
           due_date, file_export_dt,
           [css_product_id, vendor_id, phone1, sold_phone_num] AS texts,
           [TRY_CAST(regexp_extract(text, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) FOR text IN texts] AS numbers
    FROM sales_current
)
SELECT feed, sale_rec_id, sold.day AS data_dt, due.day AS due_date, exported.day AS file_export_dt,
       numbers[1] AS css_product_id, numbers[2] AS vendor_id, numbers[3] AS phone1, numbers[4] AS sold_phone_num,
       concat_ws(',',
                 if(numbers[1] IS NULL AND texts[1] IS NOT NULL, 'css_product_id', NULL),
                 if(sold.day IS NULL, 'data_dt', NULL),
                 if(due.day IS NULL AND d.due_date IS NOT NULL, 'due_date', NULL),
                 if(exported.day IS NULL AND d.file_export_dt IS NOT NULL, 'file_export_dt', NULL),
                 if(numbers[3] IS NULL AND texts[3] IS NOT NULL, 'phone1', NULL),
                 if(numbers[4] IS NULL AND texts[4] IS NOT NULL, 'sold_phone_num', NULL),
                 if(numbers[2] IS NULL AND texts[2] IS NOT NULL, 'vendor_id', NULL)) AS problems,
       NOT regexp_matches(problems, 'css_product_id|data_dt|vendor_id') AS accepted
FROM delivered d
LEFT JOIN readable_days sold ON sold.text = d.day_text
LEFT JOIN readable_days due ON due.text = d.due_date
LEFT JOIN readable_days exported ON exported.text = d.file_export_dt
