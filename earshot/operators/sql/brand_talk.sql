-- The monitored deliveries that name the brand anywhere.
SELECT *
FROM posts
WHERE lang IN ('en', 'es')
  AND regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])zenda($|[^\p{L}\p{Nd}_])')
