-- uses: yearly_fund_performance
WITH candidates AS (
    SELECT *, round(annualized_return, 9) AS gain, round(annualized_volatility, 9) AS risk
    FROM yearly_fund_performance
    WHERE n_obs >= 200 AND annualized_return IS NOT NULL AND annualized_volatility >= 1e-9
)
SELECT year, scheme_code, annualized_return, annualized_volatility
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates o
    WHERE o.year = c.year AND o.gain >= c.gain AND o.risk <= c.risk
      AND (o.gain > c.gain OR o.risk < c.risk)
)
