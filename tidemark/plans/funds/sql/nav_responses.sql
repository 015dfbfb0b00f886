SELECT * EXCLUDE (document),
       CASE WHEN json_type(document, '$.meta.scheme_code') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(document ->> '$.meta.scheme_code' AS BIGINT) END AS scheme_code,
       json_extract(document, '$.data[*]') AS items,
       coalesce(
           http_status = 200 AND scheme_code IS NOT NULL
               AND json_type(document, '$.data') = 'ARRAY',
           false
       ) AS usable
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM nav_payloads)
