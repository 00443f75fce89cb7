-- with: arrival_buckets, brand_posts
WITH counts AS (
    SELECT bucket, count(post_id) AS mentions
    FROM arrival_buckets LEFT JOIN brand_posts ON bucket = epoch_us(received_at) // 5000000
    GROUP BY bucket
),
means AS (
    SELECT *, count(*) OVER so_far AS bucket_no, sum(mentions) OVER so_far / bucket_no AS curr_avg
    FROM counts
    WINDOW so_far AS (ORDER BY bucket)
)
SELECT to_timestamp(bucket * 5 + 5) AS moment, bucket_no, mentions,
       lag(curr_avg, 1, 0) OVER (ORDER BY bucket) AS prev_avg, curr_avg,
       if(prev_avg = 0, 0, (curr_avg - prev_avg) * 100) AS rate
FROM means
