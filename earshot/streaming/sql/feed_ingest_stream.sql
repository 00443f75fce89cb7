-- with: parsed_lines
WITH fields AS (
    SELECT *,
           list_transform(
               json_extract(body, [
                   '$.id', '$.user.id', '$.user.followers_count', '$.in_reply_to_status_id',
                   '$.retweeted_status.id', '$.retweeted_status.user.id'
               ]),
               lambda field: try_cast(regexp_extract(field::VARCHAR, '^-?[0-9]+$') AS BIGINT)
           ) AS numbers
    FROM parsed_lines
    WHERE line_kind = 'post'
)
SELECT line_id, numbers[1] AS post_id, body ->> '$.text' AS text,
       try_strptime(substr(body ->> '$.created_at', 5), '%b %d %H:%M:%S %z %Y') AS created_at,
       if(json_type(body, '$.lang') = 'VARCHAR', body ->> '$.lang', NULL) AS lang,
       received_at, numbers[2] AS user_id, numbers[3] AS followers, numbers[4] AS reply_to_id,
       numbers[5] AS repost_of_id, numbers[6] AS repost_of_user_id
FROM fields
