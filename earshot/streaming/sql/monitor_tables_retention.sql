-- with: brand_posts, name_matches, notifications_backfill
WITH stored AS (
    SELECT 'BrandMention' AS record_type, epoch_us(received_at) AS instant,
           NULL::BIGINT AS product_id, true AS can_expire
    FROM brand_posts
    UNION ALL
    SELECT 'ProductMention', epoch_us(received_at), product_id, true FROM name_matches
    UNION ALL
    SELECT notification_type, epoch_us(moment) - 5000000, product_id, false
    FROM notifications_backfill
),
judged AS (
    SELECT *, can_expire AND instant // 86400000000
               < (SELECT epoch_us(max(received_at)) // 86400000000 FROM posts) AS has_expired
    FROM stored
)
SELECT record_type, to_timestamp(instant // 3600000000 * 3600) AS hour_start, product_id,
       count(*) FILTER (NOT has_expired) AS kept_rows, count(*) FILTER (has_expired) AS expired_rows
FROM judged
GROUP BY ALL
