-- Every delivery with every watched product of which it holds a keyword.
-- with: matchable_posts, keyword_hits, product_keywords, watched_products
WITH pairs AS (
    SELECT DISTINCT row_no, product_id
    FROM keyword_hits
    JOIN product_keywords USING (keyword)
    SEMI JOIN watched_products USING (product_id)
)
SELECT * FROM pairs JOIN matchable_posts USING (row_no)
