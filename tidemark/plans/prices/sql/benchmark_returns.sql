SELECT *, closing_value / lag(closing_value) OVER w - 1 AS simple_return,
       ln(1 + simple_return) AS log_return
FROM (
    SELECT unnest(['bank', 'debt', 'equity', 'gold']) AS benchmark, quote_date AS trade_date,
           unnest([close_bank, close_debt, close_equity, close_gold]) AS closing_value
    FROM wide_quotes
)
WHERE isfinite(closing_value) AND closing_value > 0
WINDOW w AS (PARTITION BY benchmark ORDER BY trade_date)
QUALIFY simple_return IS NOT NULL
