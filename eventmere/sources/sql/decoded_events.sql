-- The rows of `payloads` with `is_valid` and the typed event fields of their `payload` text.
-- DuckDB tolerates trailing commas and NaN, so the text outside strings is checked for these.
SELECT
    * EXCLUDE (doc),
    doc IS NOT NULL AS is_valid,
    CASE WHEN json_type(doc, '$.event') = 'VARCHAR' THEN doc ->> '$.event' END AS event,
    CASE WHEN json_type(doc, '$.user_id') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.user_id' AS BIGINT) END AS user_id,
    CASE WHEN json_type(doc, '$.country') = 'VARCHAR' THEN doc ->> '$.country' END AS country,
    CASE WHEN json_type(doc, '$.email') = 'VARCHAR' THEN doc ->> '$.email' END AS email,
    CASE WHEN json_type(doc, '$.item_id') = 'VARCHAR' THEN doc ->> '$.item_id' END AS item_id,
    CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> '$.amount' AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN json_type(doc, '$.ts') = 'VARCHAR' THEN doc ->> '$.ts' END AS ts_text,
    CASE WHEN regexp_full_match(
        ts_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    ) THEN try_cast(ts_text AS TIMESTAMPTZ) END AS ts,
    coalesce(event, '?') AS shown_event,
    coalesce(user_id::VARCHAR, '-') AS shown_user,
    shown_event || repeat(' ', 8 - length(shown_event)) AS padded_event,
    concat(
        padded_event, ' | user_id=', shown_user,
        ', country=' || nullif(country, ''), ', ts=' || nullif(ts_text, '')
    ) AS message_line
FROM (
    SELECT
        *,
        CASE WHEN json_valid(payload)
            AND regexp_matches(payload, '^[ \t\r\n]*\{')
            AND NOT regexp_matches(
                regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
            )
        THEN payload END AS doc
    FROM payloads
)
