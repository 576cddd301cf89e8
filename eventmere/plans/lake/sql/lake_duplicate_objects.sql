SELECT
    etag,
    size_bytes,
    first(object_key ORDER BY modified_at, object_key) AS oldest_key,
    count(*) AS copies,
    (sum(size_bytes) - size_bytes)::BIGINT AS wasted_bytes
FROM lake_objects
GROUP BY etag, size_bytes
HAVING wasted_bytes > 0
