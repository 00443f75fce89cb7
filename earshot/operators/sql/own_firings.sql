-- Brand alerts, and product alerts on a rule's own product.
-- with: brand_alerts_stream, product_alerts_own_rules
SELECT brand_rule_id AS rule_id, moment, NULL::BIGINT AS product_id, percentage_exceeded
FROM brand_alerts_stream
UNION ALL
SELECT * FROM product_alerts_own_rules
