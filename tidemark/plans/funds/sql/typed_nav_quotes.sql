SELECT scheme_code,
       CASE WHEN regexp_full_match(nav_date, ' *\d\d?-\d\d?-\d{4} *')
            THEN try_strptime(nav_date, '%d-%m-%Y')::DATE END AS nav_date,
       CASE WHEN regexp_full_match(nav, ' *\d+(\.\d+)? *') AND isfinite(TRY_CAST(nav AS DOUBLE))
            THEN nullif(TRY_CAST(nav AS DOUBLE), 0) END AS nav,
       fetched_at
FROM nav_quotes
