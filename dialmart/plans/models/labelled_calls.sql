-- Every dated call, with whether it sold.
SELECT connect_rec_id, CAST(max(call_start) AS DATE) AS call_day,
       CAST(EXISTS (FROM sales_current s WHERE s.connect_rec_id = c.connect_rec_id) AS INT) AS converted
FROM calls_current c
WHERE connect_rec_id IS NOT NULL AND call_start IS NOT NULL
GROUP BY connect_rec_id
