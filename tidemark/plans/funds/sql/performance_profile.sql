-- uses: annual_performance
WITH cells AS (
    SELECT *,
           CASE WHEN column_name IN ('scheme_code', 'n_obs') THEN 'bigint'
                WHEN column_name = 'year' THEN 'int'
                WHEN column_name LIKE 'annualized%' THEN 'double'
                ELSE 'string' END AS data_type
    FROM (SELECT COLUMNS(*)::VARCHAR FROM annual_performance)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, data_type, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       CASE WHEN data_type <> 'double' THEN count(DISTINCT cell) END AS n_distinct,
       min(TRY_CAST(cell AS DOUBLE)) FILTER (data_type <> 'string') AS min_value,
       max(TRY_CAST(cell AS DOUBLE)) FILTER (data_type <> 'string') AS max_value
FROM cells
GROUP BY column_name, data_type
