-- Top ten URLs per 300 s window sliding by 1 s, by brute-force copying lines into windows.
SELECT window_end, rank, url, count FROM (
  SELECT window_end, url, count,
         CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, url) AS INTEGER) AS rank
  FROM (SELECT to_timestamp(e) AS window_end, url, count(*) AS count
        FROM (SELECT url, unnest(generate_series(CAST(floor(epoch(ts)) AS BIGINT) + 1,
                                                 CAST(floor(epoch(ts)) AS BIGINT) + 300)) AS e
              FROM parsed_access_lines WHERE ts IS NOT NULL)
        GROUP BY e, url))
WHERE rank <= 10
