-- Per URL over the whole log: lines and their status classes.
SELECT url, count(*) AS lines,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS success,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS failure,
       count(*) FILTER (WHERE NOT (status BETWEEN 200 AND 299) AND NOT (status BETWEEN 500 AND 599)) AS other
FROM parsed_access_lines GROUP BY url
