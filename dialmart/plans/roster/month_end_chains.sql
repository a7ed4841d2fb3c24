-- Everyone with each of their superiors on the last day of each month.
-- uses: roster_versions
WITH RECURSIVE bosses AS (
    SELECT month, person, first(lower(sup_id) ORDER BY precedence) AS boss
    FROM (SELECT *, CAST(unnest(generate_series(DATE '2024-07-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS DATE)
                 AS month
          FROM roster_versions)
    WHERE last_day(month) BETWEEN first_day AND last_day
    GROUP BY month, person
    HAVING boss IS NOT NULL
),
walks AS (
    SELECT month, [person] AS path FROM bosses
    UNION ALL
    SELECT w.month, list_append(path, boss)
    FROM walks w JOIN bosses b ON b.month = w.month AND b.person = path[-1]
    WHERE NOT list_contains(path, boss)
)
SELECT w.month, path[1] AS person, path[-1] AS superior, CAST(len(path) - 1 AS INT) AS depth, b.boss IS NULL AS is_top
FROM walks w LEFT JOIN bosses b ON b.month = w.month AND b.person = path[-1]
WHERE len(path) > 1
