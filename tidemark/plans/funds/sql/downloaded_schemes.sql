-- uses: scheme_list_load
SELECT scheme_code, scheme_name, isin_growth, isin_div_reinvestment
FROM scheme_list_load
WHERE scheme_code IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scheme_code
    ORDER BY fetched_at DESC, page_id DESC, scheme_name DESC NULLS LAST,
             isin_growth DESC NULLS LAST, isin_div_reinvestment DESC NULLS LAST
) = 1
