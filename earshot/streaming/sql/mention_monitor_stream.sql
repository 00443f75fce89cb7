-- with: brand_mentions_stream, product_mentions_stream, notifications_backfill
SELECT record_type, moment, post_id, product_id, description, rule_id, percentage_exceeded
FROM (
    SELECT 'BrandMention' AS record_type, date AS moment, * FROM brand_mentions_stream
    UNION ALL BY NAME
    SELECT 'ProductMention' AS record_type, date AS moment, * FROM product_mentions_stream
    UNION ALL BY NAME
    SELECT notification_type AS record_type, coalesce(brand_rule_id, product_rule_id) AS rule_id, *
    FROM notifications_backfill
)
