-- with: name_matches
SELECT post_id, product_id, created_at AS date, text AS description FROM name_matches
