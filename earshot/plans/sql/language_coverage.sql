SELECT *, row_count / sum(row_count) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT to_timestamp(epoch_us(received_at) // 3600000000 * 3600) AS hour_start, lang,
           coalesce(lang IN ('en', 'es'), false) AS monitored,
           count(*) AS row_count,
           count(DISTINCT post_id) AS post_count,
           count(*) FILTER (text IS NULL) AS null_text_rows,
           count(*) FILTER (regexp_matches(text, '[\n\r\x{85}\x{2028}\x{2029}]')) AS multi_line_rows
    FROM posts
    GROUP BY ALL
)
