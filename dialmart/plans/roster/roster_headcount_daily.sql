-- uses: roster_versions, tenure_steps
WITH staff AS (
    SELECT DISTINCT ON (person, data_dt) *
    FROM (SELECT *, CAST(unnest(generate_series(greatest(first_day, DATE '2024-06-30'),
                                                least(last_day, DATE '2025-09-30'),
                                                INTERVAL 1 DAY)) AS DATE) AS data_dt
          FROM roster_versions)
    ORDER BY person, data_dt, precedence
)
SELECT s.data_dt, s.program, s.location, coalesce(bucket, 'UNKNOWN') AS tenure_bucket,
       count(*) AS headcount, count(*) FILTER (eve.person IS NULL) AS joiners
FROM staff s
LEFT JOIN staff eve ON eve.person = s.person AND eve.data_dt = s.data_dt - 1
LEFT JOIN tenure_steps ON s.data_dt - s.lob_start_dt BETWEEN least_days AND most_days
WHERE s.data_dt >= DATE '2024-07-01'
GROUP BY ALL
