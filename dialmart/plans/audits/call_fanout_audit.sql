-- uses: booked_sales, all_calls
SELECT *, (joined_rows - sale_rows) / nullif(sum(joined_rows - sale_rows) OVER (PARTITION BY feed), 0)
       AS inflation_share
FROM (SELECT feed, coalesce(c.queues, 0) AS queues, coalesce(c.legs, 0) AS legs, count(*) AS sale_rows,
             CAST(sum(coalesce(c.queues * c.legs, 1)) AS BIGINT) AS joined_rows
      FROM booked_sales
      LEFT JOIN (SELECT feed, connect_rec_id, count(DISTINCT [queue]) AS queues, count(*) AS legs
                 FROM all_calls
                 GROUP BY ALL) c USING (feed, connect_rec_id)
      GROUP BY ALL)
