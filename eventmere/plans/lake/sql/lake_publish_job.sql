SELECT file_path AS object_key, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
FROM staged_files
WHERE regexp_full_match(file_path, 'raw/[^/]*\.jsonl|processed/[^/]*\.(csv|json)')
