-- with: product_trend_series
SELECT rule_id AS product_rule_id, moment, product_id, rate AS percentage_exceeded
FROM product_trend_series JOIN alert_rules USING (product_id)
WHERE rule_type = 'ProductRule' AND threshold <= rate
