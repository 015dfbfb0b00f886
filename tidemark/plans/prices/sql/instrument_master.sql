SELECT instrument_token, row_number() OVER (ORDER BY instrument_token) - 1 AS serial_no,
       tradingsymbol, exchange_code, segment_code, instrument_name,
       instrument_token = min(instrument_token) OVER (PARTITION BY tradingsymbol) AS is_primary
FROM instruments
