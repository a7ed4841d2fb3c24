-- uses: target_revisions, monthly_activations
SELECT *,
       core_to_date * day(last_day(data_dt)) / day(data_dt) AS projected,
       core_to_date * day(last_day(data_dt)) // day(data_dt) >= core_target AS on_track
FROM (SELECT agent, data_dt,
             (SELECT first(core_target ORDER BY precedence) FROM target_revisions t
              WHERE t.agent = d.agent AND t.month = d.month AND CAST(set_at AS DATE) <= d.data_dt) AS core_target,
             (SELECT count(*) FROM monthly_activations a
              WHERE a.agent = d.agent AND a.month = d.month AND a.data_dt <= d.data_dt AND core_sale = 1)
                  AS core_to_date
      FROM (SELECT DISTINCT agent, month,
                   CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS data_dt
            FROM target_revisions) d)
