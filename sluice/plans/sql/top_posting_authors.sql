-- Top ten authors by distinct posts per UTC day.
SELECT day, rank, user_id, posts FROM (
  SELECT day, user_id, posts, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, user_id) AS INTEGER) AS rank
  FROM (SELECT CAST(created_at AS DATE) AS day, author.user_id AS user_id, count(DISTINCT status_id) AS posts
        FROM statuses WHERE author.user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
