WITH payloads AS (SELECT DISTINCT *, body AS payload FROM dead_letters)
SELECT
    regexp_extract(error_text, '^[^:]*') AS error_class,
    coalesce(
        list_filter(attributes, lambda entry: entry.name = 'event_type')[1].string_value, 'unknown'
    ) AS event_type,
    count(*) AS messages,
    count(*) FILTER (is_valid) AS readable_messages,
    min(dead_at) AS first_dead_at,
    max(dead_at) AS last_dead_at
FROM ({{decoded_events}})
GROUP BY 1, 2
