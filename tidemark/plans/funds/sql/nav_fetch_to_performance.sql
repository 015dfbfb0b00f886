-- uses: nav_fetch_resume, nav_history_extract, fund_directory
WITH history AS (
    SELECT scheme_code, nav_date, max(nav) AS nav
    FROM nav_history_extract
    WHERE fetch_id IN (SELECT fetch_id FROM nav_fetch_resume WHERE outcome = 'ok')
      AND nav_date IS NOT NULL AND nav IS NOT NULL
    GROUP BY ALL
), returns AS (
    SELECT *, nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1 AS r
    FROM history QUALIFY r IS NOT NULL
), yearly AS (
    SELECT scheme_code, year(nav_date)::INTEGER AS year, count(*) AS n_obs,
           nullif(exp(252 * avg(ln(1 + r))) - 1, 'inf'::DOUBLE) AS annualized_return,
           stddev_samp(r) * sqrt(252) AS annualized_volatility
    FROM returns GROUP BY ALL
)
SELECT scheme_code, year, d.* EXCLUDE (scheme_code, n_listings),
       n_obs, annualized_return, annualized_volatility
FROM yearly LEFT JOIN fund_directory d USING (scheme_code)
