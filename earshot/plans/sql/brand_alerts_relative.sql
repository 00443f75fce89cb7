-- with: arrival_buckets, brand_talk
WITH counts AS (
    SELECT bucket, count(post_id) AS mentions
    FROM arrival_buckets LEFT JOIN brand_talk ON bucket = epoch_us(received_at) // 5000000
    GROUP BY bucket
),
means AS (
    SELECT *, sum(mentions) OVER (ORDER BY bucket) / count(*) OVER (ORDER BY bucket) AS curr
    FROM counts
),
rates AS (
    SELECT *, lag(curr, 1, 0) OVER (ORDER BY bucket) AS prev,
           if(prev = 0, 0, ((curr - prev) * 100) / prev) AS rate
    FROM means
)
SELECT rule_id AS brand_rule_id, to_timestamp(bucket * 5 + 5) AS moment, mentions,
       rate AS percentage_exceeded
FROM rates JOIN alert_rules ON rule_type = 'BrandRule' AND threshold <= rate
