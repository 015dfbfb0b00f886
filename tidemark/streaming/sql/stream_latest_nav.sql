-- uses: nav_clean
SELECT scheme_code, nav_date, nav, lead(nav_date) OVER newest_first AS previous_date,
       lead(nav) OVER newest_first AS previous_nav, nav / previous_nav - 1 AS simple_return
FROM nav_clean
WINDOW newest_first AS (PARTITION BY scheme_code ORDER BY nav_date DESC)
QUALIFY row_number() OVER newest_first = 1
