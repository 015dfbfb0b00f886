-- uses: nav_store_upsert
SELECT scheme_code, year(nav_date)::INTEGER AS year, count(*) AS n_obs,
       nullif(exp(252 * avg(ln(1 + r))) - 1, 'inf'::DOUBLE) AS annualized_return,
       stddev_samp(r) * sqrt(252) AS annualized_volatility, bool_or(touched) AS is_refreshed
FROM (
    SELECT *, nav / lag(nav) OVER w - 1 AS r,
           change <> 'unchanged' OR lag(change) OVER w <> 'unchanged' AS touched
    FROM nav_store_upsert
    WINDOW w AS (PARTITION BY scheme_code ORDER BY nav_date)
)
WHERE r IS NOT NULL
GROUP BY ALL
