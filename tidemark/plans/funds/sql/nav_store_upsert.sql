-- uses: nav_clean, nav_history_extract
WITH merged AS (
    SELECT *
    FROM (
        SELECT * FROM nav_clean
        UNION ALL SELECT scheme_code, nav_date, nav, fetched_at FROM nav_history_extract
    )
    WHERE nav_date IS NOT NULL AND nav IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY scheme_code, nav_date ORDER BY fetched_at DESC, nav DESC
    ) = 1
)
SELECT m.*,
       CASE WHEN s.nav IS NULL THEN 'inserted'
            WHEN s.nav <> m.nav THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged m LEFT JOIN nav_clean s USING (scheme_code, nav_date)
