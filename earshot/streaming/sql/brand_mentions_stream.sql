-- with: brand_posts
SELECT post_id, created_at AS date, text AS description FROM brand_posts
