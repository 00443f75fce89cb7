-- with: brand_alerts_stream, product_alerts_stream
SELECT notification_type, percentage_exceeded, brand_rule_id, product_rule_id, moment, product_id
FROM (SELECT * FROM brand_alerts_stream UNION ALL BY NAME SELECT * FROM product_alerts_stream)
