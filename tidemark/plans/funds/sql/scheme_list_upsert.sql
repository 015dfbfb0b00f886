-- uses: downloaded_schemes
SELECT d.*,
       CASE WHEN s.scheme_code IS NULL THEN 'inserted'
            WHEN s.scheme_name IS NOT DISTINCT FROM d.scheme_name
             AND s.isin_growth IS NOT DISTINCT FROM d.isin_growth
             AND s.isin_div_reinvestment IS NOT DISTINCT FROM d.isin_div_reinvestment
            THEN 'unchanged'
            ELSE 'updated' END AS change
FROM downloaded_schemes d LEFT JOIN schemes s ON s.scheme_code = d.scheme_code
UNION ALL BY NAME
SELECT *, 'absent' AS change FROM schemes ANTI JOIN downloaded_schemes USING (scheme_code)
