WITH tokens AS (
    SELECT product_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
    FROM (SELECT product_id, string_split(lower(name), ' ') AS parts FROM products)
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY token_no)::INT AS pos,
       regexp_replace(token, '[[:punct:]]', '', 'g') AS keyword
FROM tokens
WHERE token <> '' AND token NOT IN (SELECT word FROM stop_words WHERE lang IN ('en', 'es'))
