-- with: name_matches
WITH kept AS (
    SELECT user_id, post_id, product_id, epoch_us(received_at) AS instant
    FROM name_matches
    WHERE user_id IS NOT NULL
    QUALIFY received_at = min(received_at) OVER (PARTITION BY post_id)
),
bursts AS (
    SELECT post_id,
           count(*) OVER (
               PARTITION BY user_id ORDER BY instant
               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
           ) AS burst
    FROM (SELECT DISTINCT user_id, post_id, instant FROM kept)
)
SELECT user_id, count(DISTINCT post_id) AS post_count, count(DISTINCT product_id) AS product_count,
       max(burst) AS peak_posts, post_count / (SELECT count(*) FROM bursts) AS share
FROM kept JOIN bursts USING (post_id)
GROUP BY user_id
