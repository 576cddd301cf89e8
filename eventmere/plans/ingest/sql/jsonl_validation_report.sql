WITH lines AS (
    SELECT
        *,
        regexp_full_match(line_text, '[ \t\r\n]*') AS is_blank,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM ({{decoded_lines}})
)
SELECT
    file_name,
    count(*) AS line_count,
    count(*) FILTER (is_blank) AS blank_lines,
    count(*) FILTER (is_valid) AS event_count,
    count(*) FILTER (NOT is_valid AND NOT is_blank) AS bad_lines,
    count(*) FILTER (is_valid AND event IS NULL) AS untyped_events,
    count(*) FILTER (event = 'signup') AS signup_count,
    min(line_no) FILTER (NOT is_valid AND NOT is_blank) AS first_bad_line
FROM lines
GROUP BY file_name
