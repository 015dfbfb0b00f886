-- uses: model_panel
WITH training AS (
    SELECT series_id, count(*) AS n, max(month_start) AS last_month, count(DISTINCT cpi) AS n_values
    FROM inflation_interpolated JOIN monthly_drivers USING (series_id, month_start)
    WHERE month_start BETWEEN DATE '2014-01-01' AND DATE '2024-08-01'
      AND food + crude + fx + policy IS NOT NULL
    GROUP BY series_id
)
SELECT series_id,
       CASE WHEN series_id NOT IN (SELECT series_id FROM inflation_interpolated) THEN 'no_figures'
            WHEN coalesce(n, 0) < 36 THEN 'too_few_training_months'
            WHEN last_month < DATE '2024-08-01' THEN 'ends_before_cutoff'
            WHEN n_values = 1 THEN 'constant_cpi'
            ELSE 'constant_food' END AS reason
FROM (SELECT series_id FROM inflation EXCEPT SELECT series_id FROM model_panel)
LEFT JOIN training USING (series_id)
