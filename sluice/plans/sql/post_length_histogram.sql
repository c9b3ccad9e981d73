-- Posts per stored language and UTF-16 length bucket of twenty, 280 and over together.
SELECT lang, CAST(least(floor((length(text) + len(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]'))) / 20) * 20, 280) AS INTEGER) AS bucket,
       count(*) AS posts
FROM statuses WHERE text IS NOT NULL GROUP BY 1, 2
