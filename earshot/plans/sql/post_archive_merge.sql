-- with: feed_ingest_stream
SELECT post_id, text, created_at, lang, received_at, origin,
       count(*) OVER (PARTITION BY post_id) AS deliveries
FROM (
    SELECT *, 'main' AS origin FROM posts
    UNION ALL BY NAME
    SELECT *, 'standby' AS origin FROM feed_ingest_stream
)
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, origin, line_id) = 1
