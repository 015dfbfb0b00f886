-- uses: sharpe_ratios, fund_directory
SELECT *,
       1 / prior_volatility / sum(1 / prior_volatility) OVER (PARTITION BY scheme_type, holding_year)
           AS weight
FROM (
    SELECT scheme_type, year + 1 AS holding_year, scheme_code,
           row_number() OVER (
               PARTITION BY scheme_type, year ORDER BY round(sharpe, 6) DESC, scheme_code
           )::INTEGER AS pick_rank,
           sharpe AS prior_sharpe, annualized_volatility AS prior_volatility
    FROM sharpe_ratios JOIN fund_directory USING (scheme_code)
    WHERE n_obs >= 200 AND sharpe IS NOT NULL AND scheme_type IS NOT NULL
)
WHERE pick_rank <= 5
