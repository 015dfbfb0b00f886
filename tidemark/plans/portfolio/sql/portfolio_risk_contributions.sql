-- uses: portfolio_selection, nav_daily_returns
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY scheme_type, holding_year) AS size
    FROM portfolio_selection
), days AS (
    SELECT scheme_type, holding_year, scheme_code, simple_return,
           sum(weight * simple_return) OVER same_day AS combined
    FROM holdings JOIN nav_daily_returns USING (scheme_code)
    WHERE year(nav_date) = holding_year - 1
    WINDOW same_day AS (PARTITION BY scheme_type, holding_year, nav_date)
    QUALIFY count(*) OVER same_day = size
)
SELECT scheme_type, holding_year, scheme_code, weight, count(combined)::INTEGER AS n_days,
       stddev_samp(combined) * sqrt(252) AS portfolio_volatility,
       CASE WHEN portfolio_volatility >= 1e-9
            THEN weight * covar_samp(simple_return, combined) / var_samp(combined) END AS risk_share
FROM holdings LEFT JOIN days USING (scheme_type, holding_year, scheme_code)
GROUP BY scheme_type, holding_year, scheme_code, weight
