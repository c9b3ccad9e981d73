-- Error-ratio alarm over a dense series of 1 s window ends with a 3000-row moving sum.
WITH per_s AS (
  SELECT CAST(floor(epoch(ts)) AS BIGINT) AS s,
         count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS bad
  FROM parsed_access_lines WHERE ts IS NOT NULL GROUP BY 1
), bounds AS (SELECT min(s) AS lo, max(s) AS hi FROM per_s),
dense AS (SELECT unnest(generate_series(lo, hi + 2999)) AS s FROM bounds),
w AS (
  SELECT d.s + 1 AS e,
         sum(coalesce(ok, 0)) OVER (ORDER BY d.s ROWS BETWEEN 2999 PRECEDING AND CURRENT ROW) AS success,
         sum(coalesce(bad, 0)) OVER (ORDER BY d.s ROWS BETWEEN 2999 PRECEDING AND CURRENT ROW) AS failure
  FROM dense d LEFT JOIN per_s p ON p.s = d.s
)
SELECT to_timestamp(e) AS window_end, CAST(success AS BIGINT) AS success, CAST(failure AS BIGINT) AS failure,
       CASE WHEN success > 0 THEN failure / success END AS ratio,
       CASE WHEN success + failure <= 100 THEN 'INSUFFICIENT_DATA'
            WHEN failure > 0.5 * success THEN 'ALARM' ELSE 'OK' END AS state
FROM w
