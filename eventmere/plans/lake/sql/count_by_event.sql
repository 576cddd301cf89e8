SELECT event, count(*) AS n FROM ({{decoded_lines}}) WHERE is_valid GROUP BY event
