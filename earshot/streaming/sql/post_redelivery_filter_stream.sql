-- with: monitored_posts
SELECT DISTINCT post_id, received_at, text, created_at, lang
FROM monitored_posts AS own
WHERE NOT EXISTS (
    FROM monitored_posts AS earlier
    WHERE earlier.post_id = own.post_id
      AND epoch_us(own.received_at) - epoch_us(earlier.received_at) BETWEEN 1 AND 600000000
)
