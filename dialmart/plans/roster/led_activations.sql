-- Activations with the roster version that their handler had on the day.
-- uses: monthly_activations, roster_versions
SELECT a.*, lower(v.mgr_id) AS manager, lower(v.sup_id) AS supervisor, v.program, v.lob_start_dt
FROM monthly_activations a
LEFT JOIN roster_versions v ON v.person = a.handler AND a.data_dt BETWEEN v.first_day AND v.last_day
QUALIFY row_number() OVER (PARTITION BY a.core_sales_id ORDER BY v.precedence) = 1
