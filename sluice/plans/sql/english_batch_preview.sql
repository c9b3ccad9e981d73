-- First English post by (received_at, status_id) of every five-second arrival bucket.
SELECT batch_end, status_id, created_at, received_at, lang, text, author, in_reply_to_status_id, repost_of_status_id
FROM (SELECT to_timestamp((CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) + 1) * 5) AS batch_end, *,
             row_number() OVER (PARTITION BY CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT)
                                ORDER BY received_at, status_id) AS rn
      FROM statuses WHERE lang = 'en')
WHERE rn = 1
