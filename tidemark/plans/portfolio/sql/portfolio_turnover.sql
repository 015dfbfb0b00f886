-- uses: portfolio_selection
SELECT scheme_type, holding_year,
       (count(*) FILTER (weight IS NOT NULL AND old_weight IS NOT NULL))::INTEGER AS n_kept,
       (count(*) FILTER (old_weight IS NULL))::INTEGER AS n_added,
       (count(*) FILTER (weight IS NULL))::INTEGER AS n_dropped,
       sum(abs(coalesce(weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover
FROM portfolio_selection
FULL JOIN (
    SELECT scheme_type, holding_year + 1 AS holding_year, scheme_code, weight AS old_weight
    FROM portfolio_selection
) USING (scheme_type, holding_year, scheme_code)
GROUP BY ALL
HAVING count(weight) > 0 AND count(old_weight) > 0
