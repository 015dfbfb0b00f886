-- uses: inflation_interpolated
SELECT series_id, month_start, 'history' AS path, NULL::INTEGER AS step, cpi
FROM inflation_interpolated
UNION ALL
SELECT series_id, (last_month + to_months(step))::DATE, 'forecast', step, cpi
FROM (
    SELECT series_id, max(month_start) AS last_month, arg_max(cpi, month_start) AS cpi,
           unnest(range(1, 61))::INTEGER AS step
    FROM inflation_interpolated GROUP BY series_id
)
