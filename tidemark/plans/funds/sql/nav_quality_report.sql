-- uses: typed_nav_quotes, nav_clean
WITH raw AS (
    SELECT scheme_code, count(*) AS n_rows,
           count(*) FILTER (nav_date IS NULL) AS n_bad_date,
           count(*) FILTER (nav_date IS NOT NULL AND nav IS NULL) AS n_bad_nav
    FROM typed_nav_quotes GROUP BY scheme_code
), kept AS (
    SELECT scheme_code, count(*) AS n, min(nav_date) AS first_date, max(nav_date) AS last_date,
           max(gap)::INTEGER AS longest_gap_days
    FROM (
        SELECT *, nav_date - lag(nav_date) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS gap
        FROM nav_clean
    )
    GROUP BY scheme_code
), conflicts AS (
    SELECT scheme_code, count(*) AS n
    FROM (
        SELECT scheme_code FROM typed_nav_quotes WHERE nav_date IS NOT NULL
        GROUP BY scheme_code, nav_date HAVING count(DISTINCT nav) > 1
    )
    GROUP BY scheme_code
)
SELECT raw.*, n_rows - n_bad_date - n_bad_nav - coalesce(kept.n, 0) AS n_superseded,
       coalesce(kept.n, 0) AS n_kept, coalesce(conflicts.n, 0) AS n_conflict_dates,
       first_date, last_date, longest_gap_days
FROM raw LEFT JOIN kept USING (scheme_code) LEFT JOIN conflicts USING (scheme_code)
