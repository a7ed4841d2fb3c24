WITH cells AS (
    SELECT 'sales_legacy' AS table_name, *
    FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_legacy) ON COLUMNS(*))
    UNION ALL
    SELECT 'sales_current', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_current) ON COLUMNS(*))
    UNION ALL
    SELECT 'calls_legacy', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM calls_legacy) ON COLUMNS(*))
    UNION ALL
    SELECT 'calls_current', * FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM calls_current) ON COLUMNS(*))
),
sizes AS (
    SELECT 'sales_legacy' AS table_name, count(*) AS row_count FROM sales_legacy
    UNION ALL SELECT 'sales_current', count(*) FROM sales_current
    UNION ALL SELECT 'calls_legacy', count(*) FROM calls_legacy
    UNION ALL SELECT 'calls_current', count(*) FROM calls_current
)
SELECT c.table_name, column_name, row_count, row_count - count(value) AS null_count,
       count(DISTINCT if(data_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count,
       if(data_type = 'VARCHAR', count(*) FILTER (regexp_full_match(value, ' *')), NULL) AS blank_count,
       if(data_type = 'VARCHAR', count(*) FILTER (regexp_full_match(value, ' *[0-9]{1,18} *')), NULL) AS integer_count,
       if(data_type = 'VARCHAR', max(length(value)), NULL) AS max_length
FROM information_schema.columns c
JOIN sizes USING (table_name)
LEFT JOIN cells ON cells.table_name = c.table_name AND cells.name = c.column_name
GROUP BY c.table_name, column_name, data_type, row_count
