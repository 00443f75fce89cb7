-- The numbers of all five-second buckets from the first arrival to the last.
SELECT unnest(generate_series(min(bucket), max(bucket))) AS bucket
FROM (SELECT epoch_us(received_at) // 5000000 AS bucket FROM posts)
