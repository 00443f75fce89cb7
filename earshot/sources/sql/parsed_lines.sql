-- Each feed line with its kind, and its payload as JSON if that is one object.
WITH parsed AS (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body
    FROM feed_lines
)
SELECT *,
       CASE
           WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
           WHEN body IS NULL THEN 'malformed'
           WHEN json_type(body, '$.id') LIKE '%BIGINT'
               AND try_cast(body ->> '$.id' AS BIGINT) IS NOT NULL
               AND json_type(body, '$.text') = 'VARCHAR' THEN 'post'
           WHEN json_type(body, '$.delete') <> 'NULL' THEN 'delete'
           WHEN json_type(body, '$.limit') <> 'NULL' THEN 'limit'
           ELSE 'unusable'
       END AS line_kind
FROM parsed
