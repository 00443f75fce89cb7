SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_day, post_id, created_at AS date,
       text AS description
FROM posts
WHERE lang IN ('en', 'es') AND lower(text) IN ('zenda', 'zendago')
