-- with: name_matches, watched_products
SELECT product_id,
       product_id IN (SELECT product_id FROM watched_products) AS watched,
       count(post_id) AS mentions,
       count(DISTINCT post_id) AS post_count,
       count(DISTINCT user_id) AS authors,
       count(repost_of_id) AS reposts,
       min(received_at) AS first_seen,
       max(received_at) AS last_seen
FROM products LEFT JOIN name_matches USING (product_id)
GROUP BY product_id
