-- uses: nav_daily_returns, benchmark_returns
WITH regimes AS (
    SELECT trade_date,
           if(stddev_samp(simple_return) OVER w * sqrt(252) > 0.20, 'stress', 'calm') AS regime
    FROM benchmark_returns
    WHERE benchmark = 'equity'
    WINDOW w AS (ORDER BY trade_date ROWS 19 PRECEDING)
    QUALIFY count(*) OVER w = 20
)
SELECT scheme_code, regime, count(*) AS n_obs,
       nullif(exp(252 * avg(log_return)) - 1, 'inf'::DOUBLE) AS annualized_return,
       stddev_samp(simple_return) * sqrt(252) AS annualized_volatility,
       min(simple_return) AS worst_return
FROM nav_daily_returns ASOF JOIN regimes ON nav_date >= trade_date
GROUP BY ALL
