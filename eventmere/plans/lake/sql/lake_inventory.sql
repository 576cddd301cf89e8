WITH objects AS (SELECT *, string_split(object_key, '/') AS segments FROM lake_objects)
SELECT
    CASE WHEN len(segments) > 1 AND segments[1] IN ('raw', 'processed', 'curated')
        THEN segments[1] ELSE 'other' END AS zone,
    CASE WHEN contains(segments[-1], '.')
        THEN lower(string_split(segments[-1], '.')[-1]) ELSE '' END AS file_format,
    count(*) AS object_count,
    count(*) FILTER (size_bytes = 0) AS empty_objects,
    sum(size_bytes)::BIGINT AS total_bytes,
    max(size_bytes) AS largest_bytes,
    max(modified_at) AS last_modified,
    sum(size_bytes)::DOUBLE * 5 / 1e12 AS scan_cost_usd
FROM objects
WHERE NOT ends_with(object_key, '/')
GROUP BY 1, 2
