-- uses: daily_closes
SELECT *, closing_value / lag(closing_value) OVER w - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM daily_closes
WINDOW w AS (PARTITION BY instrument_token ORDER BY trade_date)
QUALIFY simple_return IS NOT NULL
