-- uses: monthly_activations
WITH core AS (FROM monthly_activations WHERE core_sale = 1)
SELECT month, person, own_sales, closed_by_others, closed_for_others, top_closer
FROM (SELECT month, person,
             count(*) FILTER (part = 'own') AS own_sales,
             count(*) FILTER (part = 'passed') AS closed_by_others,
             count(*) FILTER (part = 'helped') AS closed_for_others
      FROM (SELECT month, agent AS person, if(agent = handler, 'own', 'passed') AS part FROM core
            UNION ALL
            SELECT month, handler, 'helped' FROM core WHERE agent <> handler)
      GROUP BY ALL)
LEFT JOIN (SELECT month, agent AS person, first(handler ORDER BY sales DESC, handler) AS top_closer
           FROM (SELECT month, agent, handler, count(*) AS sales FROM core WHERE agent <> handler GROUP BY ALL)
           GROUP BY ALL) USING (month, person)
