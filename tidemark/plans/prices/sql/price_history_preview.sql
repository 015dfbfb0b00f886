-- uses: instrument_daily_returns
SELECT instrument_token,
       row_number() OVER (PARTITION BY instrument_token ORDER BY trade_date) AS serial_no,
       tradingsymbol, trade_date, closing_value, simple_return,
       count(*) OVER (PARTITION BY instrument_token) AS n_rows
FROM instrument_daily_returns
QUALIFY serial_no <= 5 OR serial_no > n_rows - 5
