-- Hashtag counts of English posts for every hour-long window sliding by five minutes, by copying into windows.
SELECT to_timestamp(e) AS window_end, hashtag, count(*) AS count
FROM (SELECT hashtag, unnest(generate_series((CAST(floor(epoch_us(created_at) / 300000000) AS BIGINT) + 1) * 300,
                                             CAST(floor((epoch_us(created_at) + 3600000000) / 300000000) AS BIGINT) * 300,
                                             300)) AS e
      FROM (SELECT created_at, unnest(list_filter(string_split(rtrim(text, ' '), ' '), lambda x: starts_with(x, '#'))) AS hashtag
            FROM statuses WHERE lang = 'en' AND text IS NOT NULL AND created_at IS NOT NULL))
GROUP BY 1, 2
