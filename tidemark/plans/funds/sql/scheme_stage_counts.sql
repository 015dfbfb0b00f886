-- uses: scheme_master
WITH with_isin AS (
    SELECT * FROM schemes WHERE isin_growth IS NOT NULL OR isin_div_reinvestment IS NOT NULL
), counts (step, stage, n_rows) AS (
    SELECT 1, 'listed', count(*) FROM schemes
    UNION ALL SELECT 2, 'with_isin', count(*) FROM with_isin
    UNION ALL SELECT 3, 'joined', count(*)
              FROM with_isin LEFT JOIN broker_funds ON isin_growth = tradingsymbol
    UNION ALL SELECT 4, 'master', count(*) FROM scheme_master
)
SELECT *, 100 * n_rows / (SELECT nullif(count(*), 0) FROM schemes) AS pct_of_listed FROM counts
