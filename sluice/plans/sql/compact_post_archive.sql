-- Archived English posts per UTC day of arrival; a day is merged once a post of a later day has arrived.
SELECT day, count(DISTINCT batch) AS batches, count(*) AS posts,
       day < (SELECT CAST(to_timestamp(max(epoch_us(received_at)) // 1000000) AS DATE) FROM statuses) AS merged
FROM (SELECT CAST(received_at AS DATE) AS day, epoch_us(received_at) // 5000000 AS batch FROM statuses WHERE lang = 'en')
GROUP BY day
