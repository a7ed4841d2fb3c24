-- The texts in the sales feeds that are a real day written exactly yyyy-MM-dd.
SELECT text, TRY_CAST(text AS DATE) AS day
FROM (SELECT unnest([left(data_dt, 10), file_export_dt, due_date]) AS text FROM sales_legacy
      UNION
      SELECT unnest([left(data_dt, 10), file_export_dt, due_date]) FROM sales_current)
WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001' AND TRY_CAST(text AS DATE) IS NOT NULL
