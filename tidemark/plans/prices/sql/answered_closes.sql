WITH answers AS (
    SELECT *, TRY_CAST(body AS JSON) AS document,
           json_extract(document, '$.date[*]') AS dates,
           json_extract(document, '$.closing_value[*]') AS closes
    FROM price_payloads WHERE http_status = 200
), pairs AS (
    SELECT instrument_token, from_date, to_date, fetched_at,
           unnest(dates) ->> '$' AS day, unnest(closes) AS close
    FROM answers WHERE len(dates) = len(closes)
)
SELECT * EXCLUDE (day, close), TRY_CAST(day AS DATE) AS trade_date, TRY_CAST(close AS DOUBLE) AS price
FROM pairs
WHERE regexp_full_match(day, '\d{4}-\d\d-\d\d') AND trade_date IS NOT NULL
  AND json_type(close) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND price > 0 AND isfinite(price)
