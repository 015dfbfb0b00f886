SELECT instrument_token,
       (make_timestamp(epoch_us(candle_ts)) + INTERVAL 330 MINUTE)::DATE AS trade_date,
       first(close_price ORDER BY fetched_at DESC, close_price DESC) AS closing_value
FROM candles
WHERE candle_ts IS NOT NULL AND isfinite(close_price) AND close_price > 0
GROUP BY ALL
