-- Top five URLs per web server and UTC day of line time.
SELECT server, day, rank, url, count FROM (
  SELECT server, day, url, count,
         CAST(row_number() OVER (PARTITION BY server, day ORDER BY count DESC, url) AS INTEGER) AS rank
  FROM (SELECT split_part(file_name, '/', 1) AS server, CAST(ts AS DATE) AS day, url, count(*) AS count
        FROM parsed_access_lines WHERE ts IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
