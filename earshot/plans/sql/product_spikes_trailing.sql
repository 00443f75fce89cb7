-- with: name_matches
WITH counts AS (
    SELECT product_id, epoch_us(received_at) // 60000000 AS minute_no, count(*) AS mentions
    FROM name_matches
    GROUP BY ALL
),
compared AS (
    SELECT *,
           (SELECT coalesce(sum(past.mentions), 0)
            FROM counts AS past
            WHERE past.product_id = own.product_id
              AND own.minute_no - past.minute_no BETWEEN 1 AND 30) AS recent
    FROM counts AS own
)
SELECT product_id, to_timestamp(minute_no * 60) AS minute_start, mentions, recent / 30 AS baseline
FROM compared
WHERE mentions >= 3 AND mentions * 10 >= recent
  AND minute_no >= (SELECT epoch_us(min(received_at)) // 60000000 + 30 FROM posts)
