-- The English and Spanish deliveries of one line, numbered so that copies can be told apart.
SELECT row_number() OVER (ORDER BY post_id, received_at) AS row_no, *, lower(text) AS lower_text
FROM posts
WHERE lang IN ('en', 'es') AND NOT regexp_matches(text, '[\n\r\x{85}\x{2028}\x{2029}]')
