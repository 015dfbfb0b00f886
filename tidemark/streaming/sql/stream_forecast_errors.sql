-- uses: inflation_monthly_grid
SELECT series_id, forecast, count(*)::INTEGER AS n_months,
       sqrt(avg((cpi - forecast) ** 2)) AS rmse, avg(abs(cpi - forecast)) AS mae
FROM inflation_monthly_grid
JOIN (
    SELECT series_id, arg_max(cpi, month_start) AS forecast
    FROM inflation_monthly_grid
    WHERE cpi IS NOT NULL AND month_start <= DATE '2024-08-01'
    GROUP BY series_id
) USING (series_id)
WHERE cpi IS NOT NULL AND month_start > DATE '2024-08-01'
GROUP BY ALL
