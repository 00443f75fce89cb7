-- with: product_co_mentions
WITH RECURSIVE edges AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_co_mentions
    WHERE together * 20 >= posts_a + posts_b - together
),
reach AS (
    SELECT product_id, partner FROM edges
    UNION
    SELECT reach.product_id, edges.partner FROM reach JOIN edges ON reach.partner = edges.product_id
)
SELECT product_id, min(partner) AS cluster_id, count(*) AS cluster_size,
       (SELECT count(*) FROM edges WHERE edges.product_id = reach.product_id) AS links
FROM reach
GROUP BY product_id
