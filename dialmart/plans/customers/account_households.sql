-- Every account takes over the least label among its neighbours until no label changes.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([ban, sold_ban]) AS account, unnest([sold_ban, ban]) AS other
    FROM (SELECT ban, sold_ban FROM sales_legacy UNION SELECT ban, sold_ban FROM sales_current)
),
labels (account, household) USING KEY (account) AS (
    SELECT DISTINCT account, account FROM links WHERE account IS NOT NULL
    UNION ALL
    SELECT known.account, min(changed.household)
    FROM labels changed
    JOIN links ON links.account = changed.account
    JOIN recurring.labels known ON known.account = links.other
    WHERE changed.household < known.household
    GROUP BY known.account
)
SELECT account, household, count(*) OVER (PARTITION BY household) AS household_size FROM labels
