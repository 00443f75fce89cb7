-- with: own_firings
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY moment) AS firing_no FROM own_firings
),
sent AS (
    SELECT rule_id, moment FROM numbered WHERE firing_no = 1
    UNION ALL
    SELECT rule_id, min(numbered.moment)
    FROM sent JOIN numbered USING (rule_id)
    WHERE epoch(numbered.moment) >= epoch(sent.moment) + 300
    GROUP BY rule_id
)
SELECT rule_id, moment, product_id, percentage_exceeded,
       firing_no - lag(firing_no, 1, 0) OVER (PARTITION BY rule_id ORDER BY moment) - 1 AS held_back
FROM sent JOIN numbered USING (rule_id, moment)
