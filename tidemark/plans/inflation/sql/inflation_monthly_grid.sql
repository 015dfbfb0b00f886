-- uses: monthly_figures
SELECT series_id, month_start, figure AS cpi FROM monthly_figures WHERE measure = 'cpi'
