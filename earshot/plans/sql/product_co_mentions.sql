-- with: name_matches
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS post_count
    FROM (SELECT DISTINCT post_id, product_id FROM name_matches)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
       a.post_count AS posts_a, b.post_count AS posts_b,
       together * (SELECT count(DISTINCT post_id) FROM named) / (posts_a * posts_b) AS lift
FROM named AS a JOIN named AS b ON a.post_id = b.post_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, posts_a, posts_b
HAVING together >= 2
