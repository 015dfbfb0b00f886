-- uses: instrument_daily_returns
WITH series AS (
    SELECT instrument_token, count(*) AS n_obs, list(e ORDER BY trade_date) AS e,
           min(square) < max(square) AS varies, unnest(range(1, 11)) AS k
    FROM (
        SELECT *, log_return ** 2 AS square,
               square - avg(square) OVER (PARTITION BY instrument_token) AS e
        FROM instrument_daily_returns
    )
    GROUP BY instrument_token HAVING count(*) >= 30
), lags AS (
    SELECT instrument_token, n_obs, k,
           CASE WHEN varies
                THEN list_dot_product(e[k + 1:], e[:n_obs - k]) / list_dot_product(e, e) END AS r
    FROM series
), tested AS (
    SELECT instrument_token, n_obs, max(r) FILTER (k = 1) AS acf_1,
           n_obs * (n_obs + 2) * sum(r * r / (n_obs - k)) AS ljung_box, ljung_box / 2 AS h
    FROM lags GROUP BY instrument_token, n_obs
)
SELECT * EXCLUDE (h), exp(-h) * (1 + h + h ** 2 / 2 + h ** 3 / 6 + h ** 4 / 24) AS p_value,
       p_value < 0.05 AS is_clustered
FROM tested
