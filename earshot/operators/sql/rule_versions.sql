-- Every version of every rule, in force at the times after valid_after up to valid_through.
WITH versions AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS edited_at, 'upsert' AS op FROM alert_rules
    UNION BY NAME
    SELECT * FROM rule_edits
)
SELECT rule_id, rule_type, threshold, product_id, edited_at AS valid_after,
       lead(edited_at, 1, 'infinity') OVER (PARTITION BY rule_id ORDER BY edited_at, edit_id)
           AS valid_through
FROM versions
QUALIFY op <> 'delete'
