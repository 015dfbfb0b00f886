-- uses: preferred_listings
SELECT scheme_code, tradingsymbol, isin_growth, isin_div_reinvestment, amc, fund_name, scheme_name,
       dividend_type, scheme_type, plan_type, n_listings
FROM schemes JOIN preferred_listings ON isin_growth = tradingsymbol
