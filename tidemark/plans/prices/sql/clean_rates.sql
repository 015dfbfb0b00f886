SELECT rate_name, obs_date, first(rate ORDER BY released_at DESC, rate DESC) AS rate
FROM market_rates
WHERE isfinite(rate)
GROUP BY ALL
