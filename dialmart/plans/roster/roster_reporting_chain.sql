-- uses: month_end_chains
SELECT * EXCLUDE (month) FROM month_end_chains WHERE month = DATE '2025-09-01'
