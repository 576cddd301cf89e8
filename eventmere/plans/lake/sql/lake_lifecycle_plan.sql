WITH rules (rule_prefix, action, days) AS (
    VALUES ('raw/', 'archive', 30), ('raw/topic/', 'delete', 14), ('tmp/', 'delete', 1)
),
matched AS (
    SELECT
        object_key, rule_prefix, action, size_bytes, modified_at + to_hours(24 * days) AS due_at
    FROM lake_objects JOIN rules ON starts_with(object_key, rule_prefix)
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY length(rule_prefix) DESC) = 1
)
SELECT * FROM matched WHERE due_at <= TIMESTAMPTZ '2025-04-28 00:00:00+00'
