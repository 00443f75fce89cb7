-- with: name_matches
SELECT ['category_lang', 'category', 'lang', 'total'][grouping(category, lang) + 1] AS grain,
       category, lang, count(*) AS mentions, count(DISTINCT post_id) AS post_count,
       count(*) / (SELECT count(*) FROM name_matches) AS share
FROM name_matches
GROUP BY CUBE (category, lang)
HAVING count(*) > 0
