-- with: own_firings
WITH numbered AS (
    SELECT *, epoch(moment) - 5 * row_number() OVER (PARTITION BY rule_id ORDER BY moment) AS streak
    FROM own_firings
)
SELECT rule_id, min(moment) AS first_moment, max(moment) AS last_moment, product_id,
       count(*) AS firings, max(percentage_exceeded) AS peak_rate,
       first(moment ORDER BY percentage_exceeded DESC, moment) AS peak_moment
FROM numbered
GROUP BY rule_id, product_id, streak
