-- uses: dim_calendar, booked_sales, all_calls
WITH days AS (
    SELECT *,
           (SELECT count(*) FROM booked_sales WHERE sale_day = date) AS sale_rows,
           (SELECT count(*) FROM all_calls
            WHERE CAST(call_start AS DATE) = date AND (feed = 'current') = (call_start >= TIMESTAMP '2025-04-01'))
               AS call_legs
    FROM dim_calendar
    WHERE date BETWEEN DATE '2024-07-01' AND DATE '2025-09-30'
)
SELECT *,
       CASE WHEN sale_rows = 0 THEN 'no_sales' WHEN call_legs = 0 THEN 'no_calls'
            WHEN sale_rows < usual_sale_rows / 2 THEN 'thin' ELSE 'ok' END AS status
FROM (SELECT *, (SELECT avg(e.sale_rows) FROM days e WHERE d.date - e.date IN (7, 14, 21, 28)) AS usual_sale_rows
      FROM days d)
