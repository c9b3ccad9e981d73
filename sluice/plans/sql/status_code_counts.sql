-- Parsed lines per UTC day of line time and status code.
SELECT CAST(ts AS DATE) AS day, status, count(*) AS lines FROM parsed_access_lines GROUP BY 1, 2
