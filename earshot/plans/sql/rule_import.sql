WITH parsed AS (
    SELECT doc_no,
           if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL) AS body,
           CASE
               WHEN json_type(body, '/_id') = 'VARCHAR' THEN body ->> '/_id'
               WHEN json_type(body, '/_id/$oid') = 'VARCHAR' THEN body ->> '/_id/$oid'
           END AS id,
           body ->> '/_type' AS kind,
           CASE
               WHEN body IS NULL THEN 'malformed'
               WHEN id IS NULL THEN 'bad_id'
               WHEN coalesce(kind, '') NOT IN ('BrandRule', 'ProductRule') THEN 'unknown_type'
           END AS fault
    FROM store_documents
    WHERE doc_kind = 'rules'
),
usable AS (
    SELECT doc_no,
           if(doc_no = max(doc_no) OVER (PARTITION BY id), 'accepted', 'superseded') AS verdict,
           id AS rule_id,
           kind AS rule_type,
           if(json_type(body, '/increaseRate') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(body ->> '/increaseRate' AS DOUBLE), NULL) AS threshold,
           if(kind = 'ProductRule',
              try_cast(regexp_extract(body ->> '/product_id', '^[+-]?[0-9]+$') AS BIGINT),
              NULL) AS product_id
    FROM parsed
    WHERE fault IS NULL
)
SELECT * FROM usable
UNION ALL BY NAME
SELECT doc_no, fault AS verdict FROM parsed WHERE fault IS NOT NULL
