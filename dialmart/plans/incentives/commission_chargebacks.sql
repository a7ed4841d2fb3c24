-- uses: activation_lifecycle, commission_monthly
SELECT core_sales_id, a.agent, month AS sale_month, CAST(date_trunc('month', cancelled_on) AS DATE) AS chargeback_month,
       cancellation_id, days_active, tier_id, CAST(rate AS DECIMAL(18, 2)) AS chargeback
FROM activation_lifecycle a
JOIN commission_monthly c ON c.agent = a.agent AND c.month = date_trunc('month', data_dt)
JOIN commission_tiers USING (tier_id)
WHERE core_sale = 1 AND days_active <= 30 AND commission > 0
