-- uses: downloaded_schemes, preferred_listings, nav_response_items
WITH directory AS (
    SELECT scheme_code, tradingsymbol, isin_growth, isin_div_reinvestment, amc, fund_name,
           scheme_name, dividend_type, scheme_type, plan_type
    FROM downloaded_schemes JOIN preferred_listings ON isin_growth = tradingsymbol
), history AS (
    SELECT scheme_code, nav_date, first(nav ORDER BY fetched_at DESC, nav DESC) AS nav
    FROM nav_response_items
    WHERE requested_code IN (SELECT scheme_code FROM directory)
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
SELECT scheme_code, year, d.* EXCLUDE (scheme_code), n_obs, annualized_return, annualized_volatility
FROM yearly LEFT JOIN directory d USING (scheme_code)
