-- with: brand_posts, name_matches, brand_alerts_stream, product_alerts_stream
WITH entries AS (
    SELECT received_at AS instant, 'Ocurrencia de marca' AS message FROM brand_posts
    UNION ALL
    SELECT received_at, 'Ocurrencia de producto' FROM name_matches
    UNION ALL
    SELECT moment, 'Brand notification for rule' || brand_rule_id FROM brand_alerts_stream
    UNION ALL
    SELECT moment, 'Product notification for rule' || product_rule_id FROM product_alerts_stream
)
SELECT to_timestamp(epoch_us(instant) // 1000000) AS logged_at, 'INFO' AS log_level, message,
       strftime(make_timestamp(epoch_us(instant)), '%Y-%m-%d %H:%M:%S INFO: ') || message AS line
FROM entries
