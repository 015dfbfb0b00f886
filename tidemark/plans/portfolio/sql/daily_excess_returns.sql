-- uses: nav_daily_returns, clean_rates
SELECT scheme_code, nav_date, simple_return, obs_date AS yield_date, rate AS tbill_yield,
       simple_return - rate / 100 / 252 AS excess_return
FROM nav_daily_returns
ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_name = 'tbill') ON nav_date >= obs_date
