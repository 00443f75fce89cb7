-- Every place where a delivery holds, between word boundaries, a name that a product has ever had.
-- with: matchable_posts
WITH RECURSIVE phrases AS (
    SELECT name, regexp_replace(lower(name), '[[:punct:]]', '', 'g') AS phrase
    FROM (SELECT name FROM products UNION SELECT name FROM product_edits)
),
spelled AS (
    SELECT row_no, lower_text, name, phrase, instr(lower_text, phrase) AS start
    FROM matchable_posts JOIN phrases ON contains(lower_text, phrase)
    UNION ALL
    SELECT row_no, lower_text, name, phrase, start + instr(substr(lower_text, start + 1), phrase)
    FROM spelled
    WHERE start < length(lower_text) AND contains(substr(lower_text, start + 1), phrase)
)
SELECT row_no, name, start, start + length(phrase) AS stop
FROM spelled
WHERE len(regexp_extract_all(substr(' ' || lower_text, start, 2), '[\p{L}\p{Nd}_]')) = 1
  AND len(regexp_extract_all(substr(' ' || lower_text, stop, 2), '[\p{L}\p{Nd}_]')) = 1
