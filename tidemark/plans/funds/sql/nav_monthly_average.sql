-- uses: nav_clean
WITH observed AS (
    SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month_start, count(*) AS n_days,
           avg(nav) AS mean_nav
    FROM nav_clean GROUP BY ALL
), calendar AS (
    SELECT scheme_code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM observed GROUP BY scheme_code
)
SELECT c.scheme_code, c.month_start, coalesce(n_days, 0)::INTEGER AS n_days, mean_nav,
       v.nav AS last_nav
FROM calendar c
LEFT JOIN observed USING (scheme_code, month_start)
ASOF JOIN nav_clean v ON v.scheme_code = c.scheme_code AND last_day(c.month_start) >= v.nav_date
