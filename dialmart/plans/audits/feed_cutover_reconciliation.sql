-- uses: typed_sales
SELECT sale_day AS data_dt,
       count(*) FILTER (in_current IS NULL) AS legacy_only,
       count(*) FILTER (in_legacy IS NULL) AS current_only,
       count(*) FILTER (in_legacy = in_current) AS matching,
       count(*) FILTER (in_legacy <> in_current) AS differing
FROM (SELECT sale_day, sale_rec_id,
             string_agg(DISTINCT content ORDER BY content) FILTER (feed = 'legacy') AS in_legacy,
             string_agg(DISTINCT content ORDER BY content) FILTER (feed = 'current') AS in_current
      FROM (SELECT *, CAST(json_array(css_product_id, sold_ban, orig_agent_id, order_id) AS VARCHAR) AS content
            FROM typed_sales)
      WHERE sale_day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
      GROUP BY ALL)
GROUP BY ALL
