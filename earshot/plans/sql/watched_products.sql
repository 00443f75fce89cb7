SELECT product_id, name, count(*) AS rule_count,
       min(threshold) FILTER (NOT isnan(threshold)) AS lowest_threshold
FROM products JOIN alert_rules USING (product_id)
WHERE rule_type = 'ProductRule'
GROUP BY ALL
