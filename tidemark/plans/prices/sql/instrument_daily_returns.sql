-- uses: instrument_master, daily_closes
SELECT instrument_token, trade_date, tradingsymbol, closing_value,
       closing_value / lag(closing_value) OVER w - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM daily_closes JOIN instrument_master USING (instrument_token)
WHERE is_primary AND trade_date BETWEEN DATE '2001-01-01' AND DATE '2026-01-01'
WINDOW w AS (PARTITION BY instrument_token ORDER BY trade_date)
QUALIFY simple_return IS NOT NULL
