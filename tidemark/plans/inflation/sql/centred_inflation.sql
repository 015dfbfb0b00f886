-- uses: inflation_interpolated
SELECT series_id, row_number() OVER (w ORDER BY month_start) AS t, count(*) OVER w AS n,
       cpi - avg(cpi) OVER w AS e
FROM inflation_interpolated
WINDOW w AS (PARTITION BY series_id)
QUALIFY min(cpi) OVER w < max(cpi) OVER w
