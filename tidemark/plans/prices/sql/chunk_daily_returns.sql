-- uses: chunk_closes
SELECT *, closing_value / lag(closing_value) OVER w - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM (
    SELECT instrument_token, trade_date,
           first(price ORDER BY fetched_at DESC, price DESC) AS closing_value
    FROM chunk_closes GROUP BY ALL
)
WINDOW w AS (PARTITION BY instrument_token ORDER BY trade_date)
QUALIFY simple_return IS NOT NULL
