-- Running count, UTF-16 total and truncated average of English posts after each non-empty 1 s arrival bucket.
SELECT to_timestamp(b + 1) AS batch_end,
       CAST(sum(n) OVER (ORDER BY b) AS BIGINT) AS total_posts,
       CAST(sum(c) OVER (ORDER BY b) AS BIGINT) AS total_chars,
       CAST(trunc(sum(c) OVER (ORDER BY b) / sum(n) OVER (ORDER BY b)) AS BIGINT) AS avg_length
FROM (SELECT CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS b, count(*) AS n,
             sum(length(text) + len(regexp_extract_all(text, '[\x{10000}-\x{10FFFF}]'))) AS c
      FROM statuses WHERE lang = 'en' AND text IS NOT NULL GROUP BY 1)
