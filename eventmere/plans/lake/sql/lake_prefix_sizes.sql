SELECT
    left(object_key, cut) AS prefix,
    (cut - length(replace(left(object_key, cut), '/', '')))::INTEGER AS depth,
    count(*) AS object_count,
    sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < 1048576) AS small_objects
FROM (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM lake_objects)
WHERE cut = 0 OR substring(object_key, cut, 1) = '/'
GROUP BY 1, 2
