WITH releases AS (
    SELECT 'cpi' AS measure, series_id, try_strptime(obs_date, '%m/%d/%Y')::DATE AS month_start,
           cpi_yoy AS figure, released_at
    FROM inflation WHERE regexp_full_match(obs_date, ' *\d\d?/\d\d?/\d{4} *')
    UNION ALL
    SELECT 'food', series_id, obs_date, food_yoy, released_at FROM food_inflation
), published AS (
    SELECT measure, series_id, month_start,
           first(figure ORDER BY released_at DESC, figure DESC) FILTER (isfinite(figure)) AS figure
    FROM releases WHERE day(month_start) = 1 GROUP BY ALL
), calendar AS (
    SELECT measure, series_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM published GROUP BY measure, series_id
)
SELECT * FROM calendar LEFT JOIN published USING (measure, series_id, month_start)
