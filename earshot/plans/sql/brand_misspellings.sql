WITH uses AS (
    SELECT *, unnest(words) AS word
    FROM (
        SELECT user_id, received_at,
               list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}_]+')) AS words
        FROM posts
        WHERE lang IN ('en', 'es')
    )
)
SELECT word, count(*) AS row_count,
       count(*) FILTER (NOT list_contains(words, 'zenda')) AS missed_rows,
       count(DISTINCT user_id) AS authors, min(received_at) AS first_seen
FROM uses
-- The distance counts bytes, so every wider character is first made one byte.
WHERE damerau_levenshtein(regexp_replace(word, '[^[:ascii:]]', '?', 'g'), 'zenda') = 1
GROUP BY word
