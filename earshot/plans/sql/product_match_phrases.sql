SELECT product_id, phrase,
       count(phrase) OVER same AS same_phrase,
       min(if(phrase IS NULL, NULL, product_id)) OVER same AS lowest_id,
       coalesce(
           regexp_matches(phrase, '^[\p{L}\p{Nd}_]') AND regexp_matches(phrase, '[\p{L}\p{Nd}_]$'),
           false
       ) AS clean_edges
FROM (SELECT *, regexp_replace(lower(name), '[[:punct:]]', '', 'g') AS phrase FROM products)
WINDOW same AS (PARTITION BY phrase)
