-- uses: nav_clean
WITH worst AS (
    SELECT scheme_code, peak, 1 - nav / peak AS max_drawdown,
           CASE WHEN nav < peak THEN nav_date END AS trough_date
    FROM (SELECT *, max(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) AS peak FROM nav_clean)
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY max_drawdown DESC, nav_date) = 1
)
SELECT scheme_code, max_drawdown,
       max(nav_date) FILTER (nav_date < trough_date AND nav = peak) AS peak_date,
       trough_date,
       min(nav_date) FILTER (nav_date > trough_date AND nav >= peak) AS recovery_date
FROM nav_clean JOIN worst USING (scheme_code)
GROUP BY ALL
