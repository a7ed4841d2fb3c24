-- uses: intake_forms
WITH lines AS (
    SELECT message_id, vertical, 1 AS line_no,
           CASE vertical
               WHEN 'mobility' THEN json_extract(form, ['order_id', 'agent', 'ban', 'sold_at', 'sku', 'lines'])
               WHEN 'security'
                   THEN json_extract(form, ['contract', 'advisor', 'customer', 'signed_ms', 'kit', 'devices'])
               WHEN 'health' THEN json_extract(form, ['ref', 'agent_id', 'member', 'enrolled', 'plan', 'seats'])
           END AS fields
    FROM intake_forms
    UNION ALL
    SELECT message_id, vertical, line_no,
           json_extract(form, ['$.order.no', '$.order.rep', '$.account', '$.when'])
               || json_extract(service, ['$.sku', '$.qty'])
    FROM (SELECT *, unnest(services) AS service, CAST(generate_subscripts(services, 1) AS INT) AS line_no
          FROM (SELECT *, json_extract(form, '$.services[*]') AS services FROM intake_forms WHERE vertical = 'home'))
),
texts AS (
    SELECT *,
           [if(json_type(f) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), json_extract_string(f, '$'), NULL)
            FOR f IN fields] AS t,
           [TRY_CAST(regexp_extract(text, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) FOR text IN t] AS n,
           '([01][0-9]|2[0-3]):[0-5][0-9]' AS clock
    FROM lines
)
SELECT message_id, line_no, vertical, t[1] AS order_id, lower(t[2]) AS agent, n[3] AS sold_ban,
       CASE WHEN vertical = 'mobility' AND regexp_full_match(t[4], '\d{4}-\d\d-\d\d ' || clock || ':[0-5]\d')
                THEN TRY_CAST(t[4] AS TIMESTAMP)
            WHEN vertical = 'home' AND regexp_full_match(t[4], '\d\d/\d\d/\d{4} ' || clock)
                THEN try_strptime(t[4], '%d/%m/%Y %H:%M')
            WHEN vertical = 'security' AND n[4] < 253402300800000 THEN epoch_ms(n[4])
            WHEN vertical = 'health' AND regexp_full_match(t[4], '\d{4}-\d\d-\d\dT' || clock || ':[0-5]\d[+-]' || clock)
                THEN make_timestamp(epoch_us(TRY_CAST(t[4] AS TIMESTAMPTZ)))
       END AS sold_at,
       n[5] AS product_id, n[6] AS quantity
FROM texts
WHERE order_id <> '' AND sold_at >= TIMESTAMP '0001-01-01' AND product_id IS NOT NULL AND quantity >= 1
