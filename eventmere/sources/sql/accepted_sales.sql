SELECT
    nullif(replace(field.quoted, '""', '"') || field.plain, '') AS country,
    nullif(field.amount, '')::DOUBLE AS total_amount
FROM (
    SELECT
        '^(?:"((?:[^"]|"")*)"|([^",][^,]*)?),"?(-?\d+(?:\.\d+)?)?"?$' AS pattern,
        regexp_matches(line_text, pattern) AS is_accepted,
        regexp_extract(line_text, pattern, ['quoted', 'plain', 'amount']) AS field
    FROM country_sales_csv
    WHERE line_no > (SELECT min(line_no) FROM country_sales_csv)
)
WHERE is_accepted
