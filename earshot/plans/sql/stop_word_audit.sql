WITH entries AS (
    SELECT lang, word, count(*) AS listed FROM stop_words WHERE lang IN ('en', 'es') GROUP BY ALL
)
SELECT lang, word, listed,
       count(*) OVER (PARTITION BY word) = 2 AS in_both,
       word = lower(word) AND regexp_full_match(word, '[^ \t]+') AS well_formed,
       (SELECT count(*)
        FROM products
        WHERE word <> '' AND list_contains(string_split(lower(name), ' '), word)) AS product_count
FROM entries
