-- uses: monthly_figures
WITH known AS (SELECT * FROM monthly_figures WHERE figure IS NOT NULL)
SELECT m.measure, m.series_id, m.month_start, m.figure IS NULL AS is_filled,
       coalesce(
           m.figure,
           b.figure + (a.figure - b.figure)
               * ((m.month_start - b.month_start) / (a.month_start - b.month_start)),
           b.figure
       ) AS figure
FROM monthly_figures m
ASOF JOIN known b
    ON b.measure = m.measure AND b.series_id = m.series_id AND m.month_start >= b.month_start
ASOF LEFT JOIN known a
    ON a.measure = m.measure AND a.series_id = m.series_id AND m.month_start < a.month_start
