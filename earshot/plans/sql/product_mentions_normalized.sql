WITH RECURSIVE folded AS MATERIALIZED (
    SELECT original,
           trim(regexp_replace(
               regexp_replace(strip_accents(lower(original)), '[[:punct:]\p{Mn}]', '', 'g'),
               '[\t-\r\x{85}\p{Z}]+', ' ', 'g'
           )) AS form
    FROM (SELECT text AS original FROM posts UNION SELECT name FROM products)
),
names AS MATERIALIZED (
    SELECT product_id, form AS folded_name
    FROM products JOIN folded ON name = original
    WHERE regexp_matches(form, '[\p{L}\p{Nd}]')
),
texts AS MATERIALIZED (
    SELECT post_id, created_at, text, '.' || form || '.' AS padded
    FROM posts JOIN folded ON text = original
    WHERE lang IN ('en', 'es')
),
spelled AS (
    SELECT *, instr(padded, folded_name) AS start
    FROM texts JOIN names ON contains(padded, folded_name)
    UNION ALL
    SELECT * REPLACE (start + instr(substr(padded, start + 1), folded_name) AS start)
    FROM spelled
    WHERE contains(substr(padded, start + 1), folded_name)
),
found AS (
    SELECT DISTINCT text, product_id
    FROM spelled
    WHERE NOT regexp_matches(
        padded[start - 1] || padded[start + length(folded_name)], '[\p{L}\p{Nd}]'
    )
)
SELECT post_id, product_id, created_at AS date, text AS description
FROM texts JOIN found USING (text)
