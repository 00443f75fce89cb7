-- with: name_matches
SELECT make_timestamp(epoch_us(received_at))::DATE AS arrival_day, post_id, product_id,
       created_at AS date, text AS description
FROM name_matches
