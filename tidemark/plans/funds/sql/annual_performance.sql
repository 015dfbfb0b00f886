-- uses: yearly_fund_performance, fund_directory
SELECT scheme_code, year, d.* EXCLUDE (scheme_code, n_listings),
       n_obs, annualized_return, annualized_volatility
FROM yearly_fund_performance LEFT JOIN fund_directory d USING (scheme_code)
