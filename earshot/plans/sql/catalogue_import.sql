WITH parsed AS (
    SELECT doc_no,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body,
           try_cast(regexp_extract(body ->> '$._id', '^[+-]?[0-9]+$') AS BIGINT) AS id,
           CASE
               WHEN body IS NULL THEN 'malformed'
               WHEN id IS NULL THEN 'bad_id'
               WHEN json_type(body, '$.name') = 'VARCHAR' THEN NULL
               WHEN regexp_full_match(body ->> '$.name', '-?[0-9]+') THEN NULL
               ELSE 'bad_name'
           END AS fault
    FROM store_documents
    WHERE doc_kind = 'products'
)
SELECT doc_no,
       coalesce(
           fault, if(doc_no = max(doc_no) OVER (PARTITION BY id, fault), 'accepted', 'superseded')
       ) AS verdict,
       if(fault IS NULL, id, NULL) AS product_id,
       if(fault IS NULL, body ->> '$.name', NULL) AS name
FROM parsed
