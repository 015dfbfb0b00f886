-- uses: nav_daily_returns
SELECT scheme_code, year(nav_date)::INTEGER AS year, count(*) AS n_obs,
       nullif(exp(252 * avg(log_return)) - 1, 'inf'::DOUBLE) AS annualized_return,
       stddev_samp(simple_return) * sqrt(252) AS annualized_volatility
FROM nav_daily_returns
GROUP BY ALL
