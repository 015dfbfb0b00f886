-- uses: inflation_monthly_grid, interpolated_figures, clean_rates
WITH means AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start,
           avg(rate) FILTER (rate_name = 'crude') AS crude, avg(rate) FILTER (rate_name = 'fx') AS fx
    FROM clean_rates GROUP BY ALL
)
SELECT g.series_id, g.month_start, f.figure AS food, crude, fx, p.rate AS policy
FROM inflation_monthly_grid g
LEFT JOIN (SELECT * FROM interpolated_figures WHERE measure = 'food') f
    USING (series_id, month_start)
LEFT JOIN means USING (month_start)
ASOF LEFT JOIN (SELECT * FROM clean_rates WHERE rate_name = 'policy') p
    ON g.month_start >= p.obs_date
