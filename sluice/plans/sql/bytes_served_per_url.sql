-- Per URL: requests, bytes total and largest, and requests without a byte count.
SELECT url, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total,
       count(*) FILTER (WHERE bytes IS NULL) AS bytes_missing, max(bytes) AS max_bytes
FROM parsed_access_lines GROUP BY url
