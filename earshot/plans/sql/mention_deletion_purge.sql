-- with: brand_mentions_stream, product_mentions_stream
SELECT record_type, post_id, product_id, date, description
FROM (
    SELECT 'BrandMention' AS record_type, * FROM brand_mentions_stream
    UNION ALL BY NAME
    SELECT 'ProductMention' AS record_type, * FROM product_mentions_stream
)
ANTI JOIN post_deletions USING (post_id)
