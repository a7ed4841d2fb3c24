-- The days of service that each tenure bucket spans.
FROM (VALUES ('1 MONTH', 0, 29), ('2 MONTHS', 30, 59), ('VET', 60, 2147483647)) steps (bucket, least_days, most_days)
