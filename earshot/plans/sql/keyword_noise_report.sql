-- with: product_keywords, watched_products, keyword_hits, name_matches
WITH keywords AS (
    SELECT DISTINCT product_id, keyword
    FROM product_keywords SEMI JOIN watched_products USING (product_id)
),
found AS (
    SELECT product_id, keyword, row_no,
           count(*) OVER (PARTITION BY product_id, row_no) = 1 AS is_sole,
           name IS NOT NULL AS is_confirmed
    FROM keywords
    JOIN keyword_hits USING (keyword)
    LEFT JOIN name_matches USING (row_no, product_id)
)
SELECT product_id, keyword, count(row_no) AS hits, count(*) FILTER (is_sole) AS sole_hits,
       count(*) FILTER (is_confirmed) AS confirmed, confirmed / nullif(hits, 0) AS confirmed_share
FROM keywords LEFT JOIN found USING (product_id, keyword)
GROUP BY product_id, keyword
