-- uses: commission_monthly, commission_chargebacks
WITH RECURSIVE months AS MATERIALIZED (
    SELECT agent, month, CAST(sum(earned) AS DECIMAL(18, 2)) AS earned,
           CAST(sum(charged) AS DECIMAL(18, 2)) AS charged_back,
           row_number() OVER (PARTITION BY agent ORDER BY month) AS place
    FROM (SELECT agent, month, commission AS earned, 0 AS charged FROM commission_monthly
          UNION ALL
          SELECT agent, chargeback_month, 0, chargeback FROM commission_chargebacks)
    GROUP BY agent, month
),
carried AS (
    SELECT *, CAST(0 AS DECIMAL(18, 2)) AS opening_debt FROM months WHERE place = 1
    UNION ALL
    SELECT m.*, greatest(c.opening_debt + c.charged_back - c.earned, 0)
    FROM carried c JOIN months m ON m.agent = c.agent AND m.place = c.place + 1
)
SELECT * EXCLUDE (place), CAST(greatest(earned - charged_back - opening_debt, 0) AS DECIMAL(18, 2)) AS payout,
       CAST(greatest(opening_debt + charged_back - earned, 0) AS DECIMAL(18, 2)) AS closing_debt
FROM carried
