-- with: product_trend_series
SELECT 'ProductNotification' AS notification_type, series.product_id, rule_id AS product_rule_id,
       moment, rate AS percentage_exceeded
FROM product_trend_series AS series
JOIN alert_rules ON rule_type = 'ProductRule' AND threshold <= rate
