-- uses: history_request_ranges, answered_closes
SELECT *, closing_value / lag(closing_value) OVER w - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM (
    SELECT instrument_token, trade_date, tradingsymbol,
           first(price ORDER BY fetched_at DESC, price DESC) AS closing_value
    FROM answered_closes JOIN history_request_ranges USING (instrument_token, from_date, to_date)
    WHERE trade_date BETWEEN DATE '2001-01-01' AND DATE '2026-01-01'
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY instrument_token ORDER BY trade_date)
QUALIFY simple_return IS NOT NULL
