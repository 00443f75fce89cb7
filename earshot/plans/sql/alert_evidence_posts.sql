-- with: product_alerts_own_rules, keyword_matches
WITH candidates AS (
    SELECT *
    FROM (SELECT *, to_timestamp(epoch_us(received_at) // 5000000 * 5 + 5) AS moment
          FROM keyword_matches)
    SEMI JOIN product_alerts_own_rules USING (product_id, moment)
    QUALIFY row_number() OVER (PARTITION BY product_id, moment, post_id ORDER BY received_at) = 1
)
SELECT product_id, moment,
       row_number() OVER (
           PARTITION BY product_id, moment ORDER BY followers DESC NULLS LAST, post_id
       )::INT AS place,
       post_id, followers, text AS description
FROM candidates
QUALIFY place <= 3
