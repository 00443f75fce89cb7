-- with: notifications_backfill
SELECT rule_id,
       CASE
           WHEN coalesce(rule_type, '') NOT IN ('BrandRule', 'ProductRule') THEN 'unknown_type'
           WHEN threshold IS NULL OR isnan(threshold) THEN 'no_threshold'
           WHEN rule_type = 'ProductRule' AND products.product_id IS NULL THEN 'no_product'
           ELSE 'ok'
       END AS status,
       count(moment) AS notifications,
       count(moment) FILTER (rule_type = 'BrandRule' OR raised.product_id = alert_rules.product_id)
           AS own_notifications,
       count(DISTINCT moment) AS buckets_fired,
       min(moment) AS first_moment,
       max(moment) AS last_moment
FROM alert_rules
LEFT JOIN products ON products.product_id = alert_rules.product_id
LEFT JOIN notifications_backfill AS raised ON rule_id = coalesce(brand_rule_id, product_rule_id)
GROUP BY rule_id, status
