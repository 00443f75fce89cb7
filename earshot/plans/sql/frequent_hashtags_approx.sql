WITH tags AS (
    SELECT lang,
           unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{L}\p{Nd}_]+)', 1))) AS tag
    FROM posts
    WHERE lang IN ('en', 'es')
)
SELECT lang, tag, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY lang))::BIGINT AS tag_total
FROM tags
GROUP BY lang, tag
QUALIFY uses * 500 >= tag_total
