-- Parsed requests per method (first of exactly three request pieces) and status class.
SELECT CASE WHEN len(string_split(rtrim(request, ' '), ' ')) = 3
            THEN string_split(rtrim(request, ' '), ' ')[1] ELSE '[Error]' END AS method,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'Success' WHEN status BETWEEN 500 AND 599 THEN 'Failure'
            ELSE 'Other' END AS status_class,
       count(*) AS lines
FROM parsed_access_lines GROUP BY 1, 2
