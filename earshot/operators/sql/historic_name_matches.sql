-- Every delivery with each present or former product name that it holds.
-- with: name_occurrences, matchable_posts
SELECT *
FROM (SELECT DISTINCT row_no, name FROM name_occurrences) JOIN matchable_posts USING (row_no)
