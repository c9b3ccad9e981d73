-- Per server verdicts over 3000 s windows sliding by 60 s, by copying lines into their windows.
SELECT to_timestamp(e) AS window_end, server, success, failure,
       CASE WHEN success > 0 THEN failure / success END AS ratio,
       CASE WHEN success + failure <= 100 THEN 'INSUFFICIENT_DATA'
            WHEN failure > 0.5 * success THEN 'ALARM' ELSE 'OK' END AS state
FROM (SELECT e, server, count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS success,
             count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS failure
      FROM (SELECT split_part(file_name, '/', 1) AS server, status,
                   unnest(generate_series((CAST(floor(epoch(ts) / 60) AS BIGINT) + 1) * 60,
                                          CAST(floor((epoch(ts) + 3000) / 60) AS BIGINT) * 60, 60)) AS e
            FROM parsed_access_lines WHERE ts IS NOT NULL)
      GROUP BY 1, 2)
