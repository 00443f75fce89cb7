-- with: brand_talk
WITH uses AS (
    SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, lang,
           unnest(list_distinct(regexp_extract_all(
               regexp_replace(lower(text), 'https?://[^\t-\r ]*', '', 'g'), '[\p{L}\p{Nd}_]+'
           ))) AS word
    FROM brand_talk
),
counts AS (
    SELECT hour_start, lang, word, count(*) AS row_count
    FROM uses ANTI JOIN stop_words USING (lang, word)
    WHERE word <> 'zenda'
    GROUP BY ALL
)
SELECT hour_start, lang,
       row_number() OVER (PARTITION BY hour_start, lang ORDER BY row_count DESC, word)::INT
           AS place,
       word, row_count
FROM counts
QUALIFY place <= 20
