-- with: name_matches, watched_products
WITH counts AS (
    SELECT product_id, epoch_us(received_at) // 3600000000 AS hour_no,
           count(DISTINCT user_id) AS authors
    FROM name_matches ANTI JOIN watched_products USING (product_id)
    GROUP BY ALL
),
gains AS (
    SELECT own.*, coalesce(past.authors, 0) AS authors_before, own.authors - authors_before AS gain
    FROM counts AS own
    LEFT JOIN counts AS past ON past.product_id = own.product_id AND past.hour_no = own.hour_no - 1
)
SELECT to_timestamp(hour_no * 3600) AS hour_start,
       row_number() OVER (PARTITION BY hour_no ORDER BY gain DESC, product_id)::INT AS place,
       product_id, authors, authors_before, gain
FROM gains
WHERE gain > 0 AND hour_no > (SELECT epoch_us(min(received_at)) // 3600000000 FROM posts)
QUALIFY place <= 10
