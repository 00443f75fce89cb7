-- with: historic_name_matches
WITH versions AS (
    SELECT *, '-infinity'::TIMESTAMPTZ AS edited_at, 'upsert' AS op FROM products
    UNION BY NAME
    SELECT * FROM product_edits
),
periods AS (
    SELECT product_id, name, edited_at,
           lead(edited_at, 1, 'infinity') OVER (PARTITION BY product_id ORDER BY edited_at, edit_id)
               AS replaced_at
    FROM versions
    QUALIFY op <> 'delete'
),
-- Materialised, or the posts would be paired with the periods by time alone first.
named AS MATERIALIZED (FROM historic_name_matches)
SELECT post_id, product_id, created_at AS date, text AS description, name AS product_name
FROM named JOIN periods USING (name)
WHERE edited_at <= received_at AND received_at < replaced_at
