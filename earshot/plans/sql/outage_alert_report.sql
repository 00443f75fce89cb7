-- with: feed_gaps, notifications_backfill
SELECT gap_start, gap_end, rows_after, count(brand_rule_id) AS brand_notifications,
       count(product_rule_id) AS product_notifications
FROM feed_gaps
LEFT JOIN notifications_backfill ON moment > gap_end AND moment <= gap_end + INTERVAL 60 SECOND
GROUP BY ALL
