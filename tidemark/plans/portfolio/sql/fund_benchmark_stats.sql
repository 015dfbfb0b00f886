-- uses: nav_daily_returns, benchmark_returns
SELECT scheme_code, year(nav_date)::INTEGER AS year, benchmark, count(*) AS n_obs,
       252 * avg(own - market) AS excess_return,
       stddev_samp(own - market) * sqrt(252) AS tracking_error,
       CASE WHEN stddev_samp(market) >= 1e-12 THEN regr_slope(own, market) END AS beta,
       CASE WHEN least(stddev_samp(own), stddev_samp(market)) >= 1e-12
            THEN corr(own, market) END AS correlation
FROM (
    SELECT scheme_code, nav_date, benchmark, f.simple_return AS own, b.simple_return AS market
    FROM nav_daily_returns f JOIN benchmark_returns b ON nav_date = trade_date
    WHERE benchmark IN ('equity', 'debt')
)
GROUP BY ALL
HAVING count(*) >= 2
