-- Per server and UTC hour of line time: lines, late lines and the largest arrival lag.
SELECT split_part(file_name, '/', 1) AS server, date_trunc('hour', ts) AS hour, count(*) AS lines,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late_60s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late_1h,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_lag_s
FROM parsed_access_lines WHERE ts IS NOT NULL GROUP BY 1, 2
