-- uses: nav_clean
SELECT scheme_code, nav_date, nav,
       nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM nav_clean
QUALIFY simple_return IS NOT NULL
