-- Top ten client hosts per hour-long window sliding by ten minutes.
SELECT window_end, rank, host, count FROM (
  SELECT to_timestamp(e) AS window_end, host, count,
         CAST(row_number() OVER (PARTITION BY e ORDER BY count DESC, host) AS INTEGER) AS rank
  FROM (SELECT e, host, count(*) AS count
        FROM (SELECT host, unnest(generate_series((CAST(floor(epoch(ts) / 600) AS BIGINT) + 1) * 600,
                                                  CAST(floor((epoch(ts) + 3600) / 600) AS BIGINT) * 600, 600)) AS e
              FROM parsed_access_lines WHERE ts IS NOT NULL)
        GROUP BY 1, 2))
WHERE rank <= 10
