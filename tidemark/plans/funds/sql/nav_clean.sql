-- uses: typed_nav_quotes
SELECT *
FROM typed_nav_quotes
WHERE nav_date IS NOT NULL AND nav IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scheme_code, nav_date ORDER BY fetched_at DESC, nav DESC) = 1
