-- Every delivery with every catalogue keyword that it holds between word boundaries.
-- with: matchable_posts, product_keywords
WITH keywords AS (
    SELECT DISTINCT keyword, regexp_full_match(keyword, '[\p{L}\p{Nd}_]*') AS is_plain
    FROM product_keywords
),
post_words AS (
    SELECT *, regexp_extract_all(text, '[\p{L}\p{Nd}_]+') AS words FROM matchable_posts
),
plain_hits AS (
    SELECT row_no, unnest(list_distinct(list_append(words, ''))) AS keyword
    FROM post_words
    WHERE len(words) > 0
),
other_candidates AS MATERIALIZED (
    SELECT row_no, text, keyword
    FROM matchable_posts JOIN keywords ON NOT is_plain AND contains(text, keyword)
),
other_hits AS (
    SELECT row_no, keyword
    FROM other_candidates
    WHERE regexp_matches(
        text,
        if(regexp_matches(keyword, '^[\p{L}\p{Nd}_]'), '(^|[^\p{L}\p{Nd}_])', '[\p{L}\p{Nd}_]')
        || keyword
        || if(regexp_matches(keyword, '[\p{L}\p{Nd}_]$'), '($|[^\p{L}\p{Nd}_])', '[\p{L}\p{Nd}_]')
    )
)
SELECT row_no, keyword FROM plain_hits SEMI JOIN keywords USING (keyword)
UNION ALL
SELECT row_no, keyword FROM other_hits
