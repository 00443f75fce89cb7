-- with: historic_name_matches, catalogue_upsert
WITH old_pairs AS (
    SELECT post_id, product_id FROM historic_name_matches JOIN products USING (name)
),
new_pairs AS (
    SELECT post_id, product_id FROM historic_name_matches JOIN catalogue_upsert USING (name)
)
SELECT *, 'added' AS change_kind FROM (FROM new_pairs EXCEPT FROM old_pairs)
UNION ALL
SELECT *, 'removed' FROM (FROM old_pairs EXCEPT FROM new_pairs)
