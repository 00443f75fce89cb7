WITH lists AS (
    SELECT coalesce(list(word) FILTER (lang = 'en'), []) AS english,
           coalesce(list(word) FILTER (lang = 'es'), []) AS spanish
    FROM stop_words
),
split AS (
    SELECT post_id, lang, list_filter(string_split(lower(text), ' '), lambda t: t <> '') AS tokens
    FROM posts
    WHERE lang IN ('en', 'es')
)
SELECT post_id, lang,
       list_filter(tokens, lambda t: NOT list_contains(if(lang = 'en', english, spanish), t))
           AS own_tokens,
       list_filter(tokens, lambda t: NOT (list_contains(english, t) OR list_contains(spanish, t)))
           AS any_tokens
FROM split, lists
