-- with: keyword_matches
SELECT post_id, product_id, received_at FROM keyword_matches
