-- Per server and UTC hour of line time: lines, status classes, unparsed lines and bytes.
SELECT split_part(file_name, '/', 1) AS server, date_trunc('hour', ts) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE ok AND status BETWEEN 200 AND 299) AS success,
       count(*) FILTER (WHERE ok AND status BETWEEN 500 AND 599) AS failure,
       count(*) FILTER (WHERE ok AND NOT (status BETWEEN 200 AND 299) AND NOT (status BETWEEN 500 AND 599)) AS other_status,
       count(*) FILTER (WHERE NOT ok) AS unparsed,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM (
  SELECT a.file_name, a.ok, p.status, p.bytes, p.ts
  FROM (SELECT file_name, line_no, value, received_at,
               regexp_full_match(value, '([0-9].*) (\S+) (\S+) (\[.+?\]) "(.+?)" (\d{3}) (\S+)') AS ok,
               row_number() OVER () AS rid
        FROM access_lines) a
  LEFT JOIN (SELECT DISTINCT file_name, line_no, value, received_at, status, bytes, ts FROM parsed_access_lines) p
    ON a.ok AND p.file_name = a.file_name AND p.line_no = a.line_no AND p.value = a.value AND p.received_at = a.received_at
)
GROUP BY 1, 2
