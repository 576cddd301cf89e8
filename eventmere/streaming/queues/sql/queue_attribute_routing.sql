SELECT
    message_id,
    coalesce(
        list_filter(attributes, lambda entry: entry.name = 'event_type')[1].string_value, 'unknown'
    ) AS event_type,
    if(event_type IN ('signup', 'login', 'purchase', 'logout'), event_type, 'other') AS route,
    CASE WHEN is_valid THEN event_type = coalesce(event, 'unknown') END AS body_agrees
FROM ({{decoded_messages}})
