-- uses: model_panel
WITH histories AS (
    SELECT * EXCLUDE (split),
           list(cpi) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c,
           list(food) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM model_panel
    WINDOW w AS (PARTITION BY series_id ORDER BY month_start)
)
SELECT * EXCLUDE (c, f),
       month(month_start)::INTEGER AS month, quarter(month_start)::INTEGER AS quarter,
       year(month_start)::INTEGER AS year,
       c[-1] - c[-2] AS cpi_diff, c[-1] / c[-2] - 1 AS cpi_pct, list_avg(c) AS cpi_cum_mean,
       c[-1] AS cpi_lag_1, c[-2] AS cpi_lag_2, c[-3] AS cpi_lag_3,
       list_avg(c[-3:]) AS cpi_ma_3, list_avg(c[-6:]) AS cpi_ma_6, list_avg(c[-12:]) AS cpi_ma_12,
       list_stddev_samp(c[-3:]) AS cpi_std_3, list_stddev_samp(c[-6:]) AS cpi_std_6,
       list_stddev_samp(c[-12:]) AS cpi_std_12,
       f[-1] / f[-2] - 1 AS food_pct, list_avg(f) AS food_cum_mean,
       f[-2] AS food_lag_1, f[-3] AS food_lag_2, f[-4] AS food_lag_3,
       list_avg(f[-3:]) AS food_ma_3, list_avg(f[-6:]) AS food_ma_6,
       list_avg(f[-12:]) AS food_ma_12,
       list_stddev_samp(f[-3:]) AS food_std_3, list_stddev_samp(f[-6:]) AS food_std_6,
       list_stddev_samp(f[-12:]) AS food_std_12,
       CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY month_start)
                 <= round_even(count(*) OVER (PARTITION BY series_id) * 9 / 10, 0)
            THEN 'train' ELSE 'test' END AS split
FROM histories
WHERE len(c) >= 12 AND c[-2] <> 0 AND f[-2] <> 0
