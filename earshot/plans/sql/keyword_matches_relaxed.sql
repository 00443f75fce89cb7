-- with: watched_products
WITH RECURSIVE tokens AS (
    SELECT DISTINCT product_id,
           unnest(string_split(regexp_replace(lower(name), '[[:punct:]]', '', 'g'), ' ')) AS keyword
    FROM watched_products
),
keywords AS (
    SELECT *, count(*) OVER (PARTITION BY product_id)::INT AS keywords_total
    FROM tokens
    WHERE keyword <> '' AND keyword NOT IN (SELECT word FROM stop_words WHERE lang IN ('en', 'es'))
),
spelled AS (
    SELECT row_no, post_id, received_at, product_id, keyword, keywords_total, padded,
           instr(padded, keyword) AS start
    FROM (
        SELECT row_number() OVER () AS row_no, *, '.' || lower(text) || '.' AS padded
        FROM posts
        WHERE lang IN ('en', 'es')
    )
    JOIN keywords ON contains(padded, keyword)
    UNION ALL
    SELECT * REPLACE (start + instr(substr(padded, start + 1), keyword) AS start)
    FROM spelled
    WHERE contains(substr(padded, start + 1), keyword)
)
SELECT post_id, product_id, received_at, count(DISTINCT keyword)::INT AS keywords_found,
       keywords_total
FROM spelled
WHERE NOT regexp_matches(padded[start - 1] || padded[start + length(keyword)], '[\p{L}\p{Nd}_]')
GROUP BY row_no, post_id, product_id, received_at, keywords_total
