-- with: arrival_buckets, watched_products, keyword_matches
WITH counts AS (
    SELECT product_id, bucket, count(post_id) AS mentions
    FROM (SELECT product_id, bucket FROM watched_products, arrival_buckets)
    LEFT JOIN (SELECT *, epoch_us(received_at) // 5000000 AS bucket FROM keyword_matches)
        USING (product_id, bucket)
    GROUP BY ALL
),
means AS (
    SELECT *, count(*) OVER so_far AS bucket_no, sum(mentions) OVER so_far / bucket_no AS curr_avg
    FROM counts
    WINDOW so_far AS (PARTITION BY product_id ORDER BY bucket)
)
SELECT product_id, to_timestamp(bucket * 5 + 5) AS moment, bucket_no, mentions,
       lag(curr_avg, 1, 0) OVER (PARTITION BY product_id ORDER BY bucket) AS prev_avg, curr_avg,
       if(prev_avg = 0, 0, (curr_avg - prev_avg) * 100) AS rate
FROM means
