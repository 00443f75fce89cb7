-- with: brand_trend_series
SELECT 'BrandNotification' AS notification_type, rule_id AS brand_rule_id, moment,
       rate AS percentage_exceeded
FROM brand_trend_series JOIN alert_rules ON rule_type = 'BrandRule' AND threshold <= rate
