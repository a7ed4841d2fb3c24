SELECT DISTINCT s.*, c.call_start, c.queue, date_sub('second', c.call_start, s.sold_at) AS seconds_to_sale
FROM (SELECT sale_rec_id, connect_rec_id, TRY_CAST(data_dt AS TIMESTAMP) AS sold_at
      FROM sales_current
      WHERE strftime(sold_at, '%Y-%m-%d %H:%M:%S') = data_dt AND data_dt >= '0001') s
LEFT JOIN (FROM calls_current WHERE call_release_code IN (100, 104)) c
       ON c.connect_rec_id = s.connect_rec_id AND c.call_start BETWEEN s.sold_at - INTERVAL 2 HOUR AND s.sold_at
