-- The sales of whichever feed was the book of record on their day.
-- uses: typed_sales
SELECT * FROM typed_sales
WHERE (feed = 'legacy' AND sale_day <= DATE '2025-03-31') OR (feed = 'current' AND sale_day > DATE '2025-03-31')
