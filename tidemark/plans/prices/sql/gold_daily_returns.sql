SELECT quote_date AS trade_date, close_gold AS closing_value,
       close_gold / lag(close_gold) OVER (ORDER BY quote_date) - 1 AS simple_return,
       ln(1 + simple_return) AS log_return,
       'COMEX GOLD FUTURES (CME GROUP)' AS exchange_name, 'GC=F' AS tradingsymbol
FROM wide_quotes
WHERE quote_date >= DATE '2001-01-01' AND quote_date < DATE '2026-01-01'
  AND isfinite(close_gold) AND close_gold > 0
QUALIFY simple_return IS NOT NULL
