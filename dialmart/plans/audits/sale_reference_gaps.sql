-- uses: booked_sales, all_calls, roster_versions
SELECT feed, CAST(date_trunc('month', sale_day) AS DATE) AS month, count(*) AS sale_rows,
       count(*) FILTER (NOT has_call) AS no_call,
       count(*) FILTER (NOT has_product) AS no_product,
       count(*) FILTER (versions = 0) AS no_roster,
       count(*) FILTER (versions > 1) AS many_roster,
       count(*) FILTER (has_call AND has_product AND versions = 1) AS clean_rows
FROM (SELECT feed, sale_day,
             EXISTS (FROM all_calls c WHERE c.feed = s.feed AND c.connect_rec_id = s.connect_rec_id) AS has_call,
             EXISTS (FROM product_file WHERE product_id = s.css_product_id) AS has_product,
             (SELECT count(*) FROM roster_versions
              WHERE person = lower(s.agent_id) AND s.sale_day BETWEEN first_day AND last_day) AS versions
      FROM booked_sales s)
GROUP BY ALL
