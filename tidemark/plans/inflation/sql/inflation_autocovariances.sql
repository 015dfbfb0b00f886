-- uses: centred_inflation
SELECT series_id, n, lag::INTEGER AS lag, list_dot_product(e[lag + 1:], e[:n - lag]) / n AS g
FROM (
    SELECT series_id, n, list(e ORDER BY t) AS e, unnest(range(n)) AS lag
    FROM centred_inflation GROUP BY series_id, n
)
