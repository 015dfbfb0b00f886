-- uses: portfolio_daily_returns, benchmark_returns
SELECT scheme_type, year(nav_date)::INTEGER AS year, benchmark, count(*) AS n_obs,
       product(1 + own) - 1 AS portfolio_total, product(1 + market) - 1 AS benchmark_total,
       252 * avg(own - market) AS excess_return,
       stddev_samp(own - market) * sqrt(252) AS tracking_error,
       CASE WHEN stddev_samp(market) >= 1e-12 THEN regr_slope(own, market) END AS beta,
       CASE WHEN least(stddev_samp(own), stddev_samp(market)) >= 1e-12
            THEN corr(own, market) END AS correlation
FROM (
    SELECT scheme_type, nav_date, benchmark, portfolio_return AS own, simple_return AS market
    FROM portfolio_daily_returns JOIN benchmark_returns ON nav_date = trade_date
    WHERE benchmark IN ('equity', 'debt')
)
GROUP BY ALL
HAVING count(*) >= 2
