-- with: name_matches
SELECT product_id, to_timestamp(minute_no * 60) AS window_start,
       to_timestamp(minute_no * 60 + 300) AS window_end, count(*) AS mentions
FROM (
    SELECT product_id, epoch_us(created_at) // 60000000 - unnest(range(5)) AS minute_no
    FROM name_matches
    WHERE abs(epoch_us(received_at) - epoch_us(created_at)) <= 600000000
)
GROUP BY ALL
