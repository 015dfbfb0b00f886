-- uses: nav_responses
WITH items AS (
    SELECT fetch_id, requested_code, fetched_at, scheme_code, unnest(items) AS item
    FROM nav_responses
    WHERE usable
), typed AS (
    SELECT * EXCLUDE (item),
           CASE WHEN regexp_full_match(item ->> '$.date', ' *\d\d?-\d\d?-\d{4} *')
                THEN try_strptime(item ->> '$.date', '%d-%m-%Y')::DATE END AS nav_date,
           CASE WHEN json_type(item, '$.nav') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR regexp_full_match(item ->> '$.nav', ' *\d+(\.\d+)? *')
                THEN TRY_CAST(item ->> '$.nav' AS DOUBLE) END AS nav
    FROM items
    WHERE json_type(item) = 'OBJECT'
)
SELECT * REPLACE (CASE WHEN nav > 0 AND isfinite(nav) THEN nav END AS nav) FROM typed
