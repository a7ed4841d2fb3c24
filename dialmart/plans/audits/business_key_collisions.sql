-- uses: typed_sales
SELECT order_id || orig_agent_id || sold_ban || phone_text || prod_name AS core_sales_id,
       count(DISTINCT (order_id, orig_agent_id, sold_ban, phone_text, prod_name)) AS variants,
       count(DISTINCT sale_rec_id) AS records,
       count(DISTINCT sold_ban) AS accounts
FROM typed_sales JOIN product_file ON product_id = css_product_id
WHERE core_sales_id IS NOT NULL
GROUP BY core_sales_id
HAVING variants > 1
