-- uses: daily_closes
SELECT instrument_token, date_trunc('month', trade_date)::DATE AS month_start,
       count(*)::INTEGER AS n_days,
       first(closing_value ORDER BY trade_date) AS first_close,
       last(closing_value ORDER BY trade_date) AS last_close,
       min(closing_value) AS low_close, max(closing_value) AS high_close,
       avg(closing_value) AS mean_close
FROM daily_closes
GROUP BY ALL
