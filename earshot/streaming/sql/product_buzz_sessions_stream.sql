-- with: name_matches
WITH gaps AS (
    SELECT *,
           epoch_us(received_at)
               - epoch_us(lag(received_at) OVER (PARTITION BY product_id ORDER BY received_at))
               AS gap
    FROM name_matches
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > 120000000) OVER (PARTITION BY product_id ORDER BY received_at)
               AS session_no
    FROM gaps
)
SELECT product_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS mentions,
       max(followers) AS top_followers
FROM numbered
GROUP BY product_id, session_no
