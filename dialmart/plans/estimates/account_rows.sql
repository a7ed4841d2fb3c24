-- The exact number of sales rows of every account in each feed.
-- uses: typed_sales
SELECT feed, sold_ban, count(*) AS sale_rows FROM typed_sales WHERE sold_ban IS NOT NULL GROUP BY ALL
