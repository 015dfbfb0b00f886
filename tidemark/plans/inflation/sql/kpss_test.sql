-- uses: inflation_interpolated, centred_inflation, inflation_autocovariances
WITH pilot AS (
    SELECT series_id, n, sum(if(lag = 0, g, 2 * g)) AS a, sum(2 * lag * g) AS b
    FROM inflation_autocovariances WHERE n >= 24 AND lag <= n ** (2 / 9) GROUP BY ALL
), bandwidth AS (
    SELECT series_id,
           least(floor(1.1447 * (n * (b / a) ** 2) ** (1 / 3)), n - 1)::INTEGER AS lags_used
    FROM pilot WHERE a <> 0
), long_run AS (
    SELECT series_id, lags_used,
           sum(if(lag = 0, g, 2 * g) * (1 - lag / (lags_used + 1))) AS variance
    FROM inflation_autocovariances JOIN bandwidth USING (series_id)
    WHERE lag <= lags_used GROUP BY ALL
), tested AS (
    SELECT series_id, lags_used, sum(running ** 2 / n ** 2 / variance) AS statistic
    FROM (SELECT *, sum(e) OVER (PARTITION BY series_id ORDER BY t) AS running FROM centred_inflation)
    JOIN long_run USING (series_id)
    GROUP BY ALL
)
SELECT series_id, statistic,
       CASE WHEN statistic <= 0.347 THEN 0.10
            WHEN statistic <= 0.463 THEN 0.10 - 0.05 * (statistic - 0.347) / (0.463 - 0.347)
            WHEN statistic <= 0.574 THEN 0.05 - 0.025 * (statistic - 0.463) / (0.574 - 0.463)
            WHEN statistic <= 0.739 THEN 0.025 - 0.015 * (statistic - 0.574) / (0.739 - 0.574)
            WHEN statistic > 0.739 THEN 0.01 END AS p_value,
       lags_used
FROM (SELECT DISTINCT series_id FROM inflation_interpolated) LEFT JOIN tested USING (series_id)
