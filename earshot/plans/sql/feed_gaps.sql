WITH steps AS (
    SELECT bucket, lag(bucket) OVER (ORDER BY bucket) AS previous
    FROM (SELECT DISTINCT epoch_us(received_at) // 5000000 AS bucket FROM posts)
),
gaps AS (
    SELECT to_timestamp(previous * 5 + 5) AS gap_start, to_timestamp(bucket * 5) AS gap_end,
           bucket - previous - 1 AS empty_buckets
    FROM steps
    WHERE empty_buckets >= 6
)
SELECT gaps.*, count(*) AS rows_after
FROM gaps JOIN posts ON received_at >= gap_end AND received_at < gap_end + INTERVAL 60 SECOND
GROUP BY ALL
