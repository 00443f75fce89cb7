-- with: name_matches
SELECT hour_start, lang,
       row_number() OVER (PARTITION BY hour_start, lang ORDER BY mentions DESC, product_id)::INT
           AS place,
       product_id, name, mentions
FROM (
    SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, lang,
           product_id, name, count(*) AS mentions
    FROM name_matches
    GROUP BY ALL
)
QUALIFY place <= 10
