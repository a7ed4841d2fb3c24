SELECT d AS date,
       CAST(year(d) AS INT) AS year,
       CAST(month(d) AS INT) AS month_number,
       monthname(d) AS month_name,
       CAST(quarter(d) AS INT) AS quarter_number,
       'Q' || quarter(d) AS quarter_label,
       CAST(strftime(d, '%U') AS INT) AS week_of_year,
       week_of_year || '-' || year(d) AS week_year_key,
       'W' || ((day(d) + 6) // 7) AS week_of_month,
       CAST(dayofweek(d) + 1 AS INT) AS day_of_week_number,
       dayname(d) AS day_name,
       CAST(dayofyear(d) AS INT) AS day_of_year,
       if(isodow(d) >= 6, 'Weekend', 'Weekday') AS day_type,
       month_name || '-' || year(d) AS month_year_label,
       quarter_label || ',' || year(d) AS quarter_year_label
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', make_timestamp(epoch_us(now())), INTERVAL 1 DAY)) AS DATE)
          AS d)
