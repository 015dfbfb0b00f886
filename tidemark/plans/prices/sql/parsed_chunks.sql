SELECT * EXCLUDE (document),
       json_extract(document, '$.date[*]') AS dates,
       json_extract(document, '$.closing_value[*]') AS closes,
       coalesce(
           json_type(document, '$.date') = 'ARRAY'
               AND json_type(document, '$.closing_value') = 'ARRAY'
               AND len(dates) = len(closes),
           false
       ) AS usable
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM price_chunks)
