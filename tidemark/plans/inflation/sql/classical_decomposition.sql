-- uses: inflation_interpolated
WITH windows AS (
    SELECT series_id, month_start, cpi,
           list(cpi) OVER (
               PARTITION BY series_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING
           ) AS around
    FROM inflation_interpolated
    QUALIFY count(*) OVER (PARTITION BY series_id) >= 24
), trended AS (
    SELECT * EXCLUDE (around), month(month_start) AS phase,
           (list_sum(around) - (around[1] + around[13]) / 2) / 12 AS trend
    FROM windows
), seasons AS (
    SELECT series_id, phase,
           avg(cpi - trend) - avg(avg(cpi - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trended GROUP BY series_id, phase
)
SELECT * EXCLUDE (phase), cpi - trend - seasonal AS remainder
FROM trended JOIN seasons USING (series_id, phase)
