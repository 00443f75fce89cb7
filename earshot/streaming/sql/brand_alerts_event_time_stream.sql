WITH on_time AS (
    SELECT *, epoch_us(created_at) // 5000000 AS bucket
    FROM posts
    WHERE abs(epoch_us(received_at) - epoch_us(created_at)) <= 600000000
),
counts AS (
    SELECT bucket,
           count(*) FILTER (lang IN ('en', 'es') AND lower(text) IN ('zenda', 'zenda go')) AS found
    FROM (SELECT unnest(generate_series(min(bucket), max(bucket))) AS bucket FROM on_time)
    LEFT JOIN on_time USING (bucket)
    GROUP BY bucket
),
means AS (
    SELECT bucket, sum(found) OVER (ORDER BY bucket) / count(*) OVER (ORDER BY bucket) AS curr
    FROM counts
),
rates AS (
    SELECT bucket, lag(curr, 1, 0) OVER (ORDER BY bucket) AS prev,
           if(prev = 0, 0, (curr - prev) * 100) AS rate
    FROM means
)
SELECT rule_id AS brand_rule_id, to_timestamp(bucket * 5 + 5) AS moment, rate AS percentage_exceeded
FROM rates JOIN alert_rules ON rule_type = 'BrandRule' AND threshold <= rate
