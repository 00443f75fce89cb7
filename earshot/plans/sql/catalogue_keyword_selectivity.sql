-- with: product_keywords, keyword_hits, matchable_posts
WITH keywords AS (
    SELECT keyword, count(DISTINCT product_id) AS product_count
    FROM product_keywords
    WHERE keyword <> ''
    GROUP BY keyword
),
counted AS (SELECT keyword, count(*) AS found FROM keyword_hits GROUP BY keyword)
SELECT keyword, product_count, coalesce(found, 0) AS hits,
       hits / (SELECT nullif(count(*), 0) FROM matchable_posts) AS hit_share
FROM keywords LEFT JOIN counted USING (keyword)
