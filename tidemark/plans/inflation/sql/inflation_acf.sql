-- uses: inflation_autocovariances
SELECT series_id, lag, acf, 1.96 / sqrt(n) AS white_noise_band,
       1.96 * sqrt((1 + 2 * coalesce(sum(acf * acf) OVER smaller, 0)) / n) AS bartlett_band,
       abs(acf) > bartlett_band AS is_significant
FROM (
    SELECT *, g / first(g) OVER (PARTITION BY series_id ORDER BY lag) AS acf
    FROM inflation_autocovariances
)
WHERE lag BETWEEN 1 AND 48
WINDOW smaller AS (
    PARTITION BY series_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
