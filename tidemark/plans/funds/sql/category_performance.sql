-- uses: annual_performance
SELECT year, dimension, coalesce(member, 'unknown') AS member, count(*) AS n_funds,
       avg(annualized_return) AS mean_return, median(annualized_return) AS median_return,
       median(annualized_volatility) AS median_volatility
FROM (
    SELECT *, unnest(['scheme_type', 'amc', 'all']) AS dimension,
           unnest([scheme_type, amc, 'all']) AS member
    FROM annual_performance
    WHERE n_obs >= 200 AND annualized_return IS NOT NULL
)
GROUP BY ALL
