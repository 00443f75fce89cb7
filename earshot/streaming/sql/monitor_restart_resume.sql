-- with: brand_posts, name_matches, notifications_backfill
WITH mentions AS (
    SELECT 'BrandMention' AS record_type, received_at FROM brand_posts
    UNION ALL
    SELECT 'ProductMention', received_at FROM name_matches
)
SELECT record_type, to_timestamp(epoch_us(received_at) // 5000000 * 5 + 5) AS moment,
       count(*) AS stored_rows, NULL::DOUBLE AS top_rate
FROM mentions
GROUP BY ALL
UNION ALL
SELECT notification_type, moment, count(*), max(percentage_exceeded)
FROM notifications_backfill
GROUP BY ALL
