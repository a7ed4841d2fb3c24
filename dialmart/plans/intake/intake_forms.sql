-- Each message once, with its payload as a form if that is a JSON object. Numbers are quoted to keep their text.
SELECT DISTINCT *,
       CASE WHEN NOT json_valid(payload) THEN NULL
            WHEN json_type(payload) = 'OBJECT'
                THEN CAST(regexp_replace(payload, '"((?:[^"\\]|\\.)*)"|(-?[0-9][0-9.eE+-]*)', '"\1\2"', 'g') AS JSON)
       END AS form
FROM intake_messages
