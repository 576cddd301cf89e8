SELECT
    coalesce(file_path, object_key) AS object_key,
    CASE
        WHEN etag IS NULL THEN 'upload'
        WHEN file_path IS NULL THEN 'remote_only'
        WHEN octet_length(file_bytes) = size_bytes AND md5(file_bytes) = etag THEN 'skip'
        ELSE 'overwrite'
    END AS action,
    octet_length(file_bytes) AS local_bytes,
    size_bytes AS remote_bytes
FROM staged_files FULL JOIN lake_objects ON file_path = object_key
WHERE regexp_full_match(
    coalesce(file_path, lake_objects.object_key), 'raw/[^/]*\.jsonl|processed/[^/]*\.(csv|json)'
)
