-- Every call leg of both feeds.
SELECT 'legacy' AS feed, * FROM calls_legacy
UNION ALL BY NAME
SELECT 'current' AS feed, * FROM calls_current
