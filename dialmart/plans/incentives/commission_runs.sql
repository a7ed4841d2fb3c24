-- Commission statements three ways: by all that is known, by what was known when August 2025 closed,
-- and with each order line credited to its first agent alone.
-- uses: activation_candidates, target_revisions
WITH first_claims AS (
    SELECT order_id, sold_ban, css_product_id, first(agent ORDER BY data_dt, agent) AS claimant
    FROM activation_candidates
    WHERE order_id <> ''
    GROUP BY ALL
),
sold AS (
    SELECT run, agent, CAST(date_trunc('month', data_dt) AS DATE) AS month, count(*) FILTER (core_sale = 1) AS sales
    FROM (SELECT DISTINCT ON (run, core_sales_id) *
          FROM (SELECT 'final' AS run, * FROM activation_candidates
                UNION ALL
                SELECT 'closed', * FROM activation_candidates WHERE export_day <= DATE '2025-08-31'
                UNION ALL
                SELECT 'single_credit', c.*
                FROM activation_candidates c LEFT JOIN first_claims USING (order_id, sold_ban, css_product_id)
                WHERE agent = coalesce(claimant, agent))
          ORDER BY run, core_sales_id, precedence)
    GROUP BY ALL
),
due AS (
    SELECT run, agent, month, pay_plan, core_target, coalesce(sales, 0) AS core_sales
    FROM (SELECT DISTINCT ON (run, agent, month) *
          FROM (SELECT unnest(['final', 'single_credit']) AS run, * FROM target_revisions
                UNION ALL
                SELECT 'closed', * FROM target_revisions WHERE set_at < TIMESTAMP '2025-09-01')
          ORDER BY run, agent, month, precedence)
    LEFT JOIN sold USING (run, agent, month)
    WHERE core_target > 0
)
SELECT due.*, core_sales / core_target AS attainment, tier_id,
       CAST(core_sales * coalesce(rate, 0) AS DECIMAL(18, 2)) AS commission
FROM due
LEFT JOIN commission_tiers t
       ON t.pay_plan = due.pay_plan AND 100 * core_sales // core_target >= lo_pct
      AND coalesce(100 * core_sales // core_target < hi_pct, true)
QUALIFY row_number() OVER (PARTITION BY run, agent, month ORDER BY tier_id DESC) = 1
