-- Escaped Hindi texts of the five-second batches archived before the running total passes 1000.
WITH rows AS (
  SELECT (CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) + 1) * 5000 AS batch_ms, text
  FROM statuses WHERE lang = 'hi' AND text IS NOT NULL
), batches AS (
  SELECT batch_ms, count(*) AS n FROM rows GROUP BY 1
), kept AS (
  SELECT batch_ms FROM (SELECT batch_ms, sum(n) OVER (ORDER BY batch_ms) - n AS before FROM batches) WHERE before <= 1000
)
SELECT CAST(batch_ms AS BIGINT) AS batch_ms,
       replace(replace(replace(text, '\', '\\'), chr(13), '\r'), chr(10), '\n') AS line
FROM rows WHERE batch_ms IN (SELECT batch_ms FROM kept)
