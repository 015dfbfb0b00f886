SELECT scheme_code, tradingsymbol, isin_growth, isin_div_reinvestment, amc, fund_name, scheme_name,
       dividend_type, scheme_type, plan_type, 'https://funds.example/mf/' || scheme_code AS url
FROM schemes JOIN broker_funds ON isin_growth = tradingsymbol
WHERE amc IS NOT NULL OR fund_name IS NOT NULL
