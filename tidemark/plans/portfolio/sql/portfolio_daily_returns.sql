-- uses: portfolio_selection, nav_daily_returns
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY scheme_type ORDER BY nav_date) AS growth
FROM (
    SELECT scheme_type, nav_date, count(*)::INTEGER AS n_reporting,
           sum(weight * simple_return) AS portfolio_return
    FROM portfolio_selection JOIN nav_daily_returns USING (scheme_code)
    WHERE year(nav_date) = holding_year
    GROUP BY ALL
)
