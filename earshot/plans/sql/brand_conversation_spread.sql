-- A breadth-first search, one level per step.
-- with: brand_talk
WITH RECURSIVE links AS (SELECT post_id, unnest([reply_to_id, repost_of_id]) AS parent FROM posts),
reached (post_id, source_id, hops) USING KEY (post_id) AS (
    SELECT DISTINCT post_id, post_id, 0 FROM brand_talk
    UNION ALL
    SELECT links.post_id, min(source_id), min(hops) + 1
    FROM reached JOIN links ON links.parent = reached.post_id
    WHERE links.post_id NOT IN (SELECT post_id FROM recurring.reached)
    GROUP BY links.post_id
)
SELECT * FROM reached
