-- with: brand_talk
SELECT asked.post_id, asked.received_at, reply.post_id AS reply_id,
       (epoch_us(reply.received_at) - epoch_us(asked.received_at)) / 1000000 AS wait_seconds
FROM brand_talk AS asked
LEFT JOIN posts AS reply
    ON reply.reply_to_id = asked.post_id AND reply.post_id <> asked.post_id
    AND epoch_us(reply.received_at) - epoch_us(asked.received_at) BETWEEN 0 AND 900000000
QUALIFY row_number() OVER (
    PARTITION BY asked.post_id, asked.received_at ORDER BY reply.received_at, reply.post_id
) = 1
