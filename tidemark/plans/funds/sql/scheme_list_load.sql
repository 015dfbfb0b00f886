SELECT page_id, fetched_at,
       CASE WHEN json_type(item, '$.schemeCode') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(item ->> '$.schemeCode' AS BIGINT) END AS scheme_code,
       item ->> '$.schemeName' AS scheme_name,
       item ->> '$.isinGrowth' AS isin_growth,
       item ->> '$.isinDivReinvestment' AS isin_div_reinvestment
FROM (
    SELECT page_id, fetched_at, unnest(json_extract(TRY_CAST(body AS JSON), '$[*]')) AS item
    FROM scheme_pages
)
WHERE json_type(item) = 'OBJECT'
