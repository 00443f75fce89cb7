-- with: parsed_lines
SELECT *, line_count / sum(line_count) OVER (PARTITION BY minute_start) AS share
FROM (
    SELECT to_timestamp(epoch_us(received_at) // 60000000 * 60) AS minute_start, line_kind,
           count(*) AS line_count
    FROM parsed_lines
    GROUP BY ALL
)
