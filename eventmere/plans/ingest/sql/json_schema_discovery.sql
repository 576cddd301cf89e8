WITH objects AS (SELECT landed_at, payload FROM ({{decoded_lines}}) WHERE is_valid)
SELECT
    entry.key AS field_name,
    CASE entry.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    count(*) AS line_count,
    count(*) / (SELECT count(*) FROM objects) AS share,
    min(landed_at) AS first_seen,
    max(landed_at) AS last_seen
FROM objects, json_each(payload) AS entry
GROUP BY 1, 2
