-- uses: inflation_interpolated, monthly_drivers
WITH months AS (
    SELECT series_id, month_start, cpi, food, crude, fx, policy,
           CASE WHEN month_start <= DATE '2024-08-01' THEN 'train' ELSE 'test' END AS split
    FROM inflation_interpolated JOIN monthly_drivers USING (series_id, month_start)
    WHERE month_start >= DATE '2014-01-01' AND food + crude + fx + policy IS NOT NULL
)
SELECT *
FROM months
WHERE series_id IN (
    SELECT series_id FROM months WHERE split = 'train' GROUP BY series_id
    HAVING count(*) >= 36 AND max(month_start) = DATE '2024-08-01'
       AND count(DISTINCT cpi) > 1 AND count(DISTINCT food) > 1
)
