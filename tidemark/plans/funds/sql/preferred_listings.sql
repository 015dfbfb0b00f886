-- uses: broker_fund_load
SELECT *, count(*) OVER (PARTITION BY tradingsymbol) AS n_listings
FROM broker_fund_load
WHERE amc IS NOT NULL OR fund_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tradingsymbol
    ORDER BY last_price_date DESC NULLS LAST, amc, fund_name, dividend_type, scheme_type, plan_type
) = 1
