-- Notifications under the edited rules, for one unbroken run and for a fresh run on each day.
-- with: arrival_buckets, rule_versions, brand_posts, matchable_posts, keyword_hits
WITH run_buckets AS (
    SELECT daily, bucket,
           min(bucket) OVER (PARTITION BY daily, if(daily, bucket // 17280, 0)) AS run_start
    FROM arrival_buckets, (VALUES (false), (true)) AS schedules (daily)
),
subjects AS (
    SELECT run_start, NULL::BIGINT AS product_id FROM run_buckets
    UNION
    SELECT run_start, product_id
    FROM (SELECT DISTINCT run_start, to_timestamp(run_start * 5) AS started FROM run_buckets)
    JOIN rule_versions ON valid_after < started AND started <= valid_through
    SEMI JOIN products USING (product_id)
    WHERE rule_type = 'ProductRule'
),
counts AS (
    SELECT NULL AS counted_id, epoch_us(received_at) // 5000000 AS counted_in, count(*) AS found
    FROM brand_posts
    GROUP BY ALL
    UNION ALL
    SELECT product_id, epoch_us(received_at) // 5000000, count(DISTINCT row_no)
    FROM (FROM product_keywords SEMI JOIN subjects USING (product_id))
    JOIN keyword_hits USING (keyword)
    JOIN matchable_posts USING (row_no)
    GROUP BY ALL
),
means AS (
    SELECT daily, run_start, product_id, to_timestamp(bucket * 5 + 5) AS moment,
           sum(coalesce(found, 0)) OVER (PARTITION BY daily, run_start, product_id ORDER BY bucket)
               / (bucket - run_start + 1) AS curr
    FROM run_buckets
    JOIN subjects USING (run_start)
    LEFT JOIN counts ON counted_in = bucket AND counted_id IS NOT DISTINCT FROM product_id
),
rates AS (
    SELECT *,
           lag(curr, 1, 0) OVER (PARTITION BY daily, run_start, product_id ORDER BY moment) AS prev,
           if(prev = 0, 0, (curr - prev) * 100) AS rate,
           if(product_id IS NULL, 'Brand', 'Product') AS kind
    FROM means
)
SELECT daily, kind || 'Notification' AS notification_type, rate AS percentage_exceeded,
       if(kind = 'Brand', rule_id, NULL) AS brand_rule_id,
       if(kind = 'Product', rule_id, NULL) AS product_rule_id, moment, rates.product_id
FROM rates JOIN rule_versions ON rule_type = kind || 'Rule' AND threshold <= rate
WHERE valid_after < moment AND moment <= valid_through
