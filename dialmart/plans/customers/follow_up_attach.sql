-- uses: monthly_activations
SELECT month, prod_lob, count(*) AS core_sales, count(*) FILTER (attached) AS same_day, count(wait) AS followed_up,
       count(wait) FILTER (NOT attached) AS only_later, avg(wait) AS avg_days
FROM (SELECT c.core_sales_id, c.month, c.prod_lob, coalesce(bool_or(a.data_dt = c.data_dt), false) AS attached,
             min(nullif(a.data_dt - c.data_dt, 0)) AS wait
      FROM monthly_activations c
      LEFT JOIN (FROM monthly_activations WHERE core_sale = 0) a
             ON a.sold_ban = c.sold_ban AND a.data_dt BETWEEN c.data_dt AND c.data_dt + 30
      WHERE c.core_sale = 1
      GROUP BY ALL)
GROUP BY ALL
