SELECT * REPLACE (
    TRY_CAST(regexp_extract(last_price_date, '^ *(\d{4}-\d\d-\d\d)( \d\d?:\d\d.*)? *$', 1) AS DATE)
        AS last_price_date
)
FROM broker_funds
