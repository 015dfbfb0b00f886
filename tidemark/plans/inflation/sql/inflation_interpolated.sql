-- uses: interpolated_figures
SELECT series_id, month_start, figure AS cpi, is_filled
FROM interpolated_figures
WHERE measure = 'cpi'
