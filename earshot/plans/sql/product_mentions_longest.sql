-- with: name_occurrences, matchable_posts
SELECT post_id, product_id, count(*)::INT AS occurrences, min(start)::INT AS first_pos
FROM name_occurrences AS own JOIN products USING (name) JOIN matchable_posts USING (row_no)
WHERE stop > start AND NOT EXISTS (
    FROM name_occurrences AS other JOIN products USING (name)
    WHERE other.row_no = own.row_no AND other.start <= own.start AND other.stop >= own.stop
      AND other.stop - other.start > own.stop - own.start
)
GROUP BY row_no, post_id, product_id
