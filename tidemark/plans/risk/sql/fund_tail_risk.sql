-- uses: nav_daily_returns
SELECT scheme_code, count(*) AS n_obs,
       -quantile_cont(r, 0.05) AS var_95, -avg(r) FILTER (20 * place <= n - 1) AS es_95,
       -quantile_cont(r, 0.01) AS var_99, -avg(r) FILTER (100 * place <= n - 1) AS es_99,
       CASE WHEN avg(e ** 2) >= 1e-24 THEN avg(e ** 3) / avg(e ** 2) ** 1.5 END AS skewness,
       CASE WHEN avg(e ** 2) >= 1e-24 THEN avg(e ** 4) / avg(e ** 2) ** 2 - 3 END AS excess_kurtosis
FROM (
    SELECT scheme_code, simple_return AS r, r - avg(r) OVER w AS e, count(*) OVER w AS n,
           row_number() OVER (w ORDER BY r) - 1 AS place
    FROM nav_daily_returns
    WINDOW w AS (PARTITION BY scheme_code)
)
GROUP BY scheme_code
