-- uses: yearly_fund_performance, clean_rates
SELECT *,
       CASE WHEN annualized_volatility >= 1e-9
            THEN (annualized_return - risk_free) / annualized_volatility END AS sharpe
FROM yearly_fund_performance
LEFT JOIN (
    SELECT year(obs_date)::INTEGER AS year, avg(rate) / 100 AS risk_free
    FROM clean_rates WHERE rate_name = 'tbill' GROUP BY ALL
) USING (year)
