-- with: brand_talk
SELECT post_id,
       if(regexp_matches(lower(text), '(^|[^\p{L}\p{Nd}_])zenda go($|[^\p{L}\p{Nd}_])'),
          'zenda go', 'zenda') AS term,
       created_at AS date,
       text AS description
FROM brand_talk
