-- First delivery of every post with the number of deliveries.
SELECT status_id, created_at, received_at, lang, text, author, in_reply_to_status_id, repost_of_status_id, deliveries
FROM (SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn,
             count(*) OVER (PARTITION BY status_id) AS deliveries
      FROM statuses)
WHERE rn = 1
