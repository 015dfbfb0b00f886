-- uses: nav_response_items, fund_directory
SELECT fetch_id, fetched_at, scheme_code, d.* EXCLUDE (scheme_code, n_listings), nav_date, nav
FROM nav_response_items LEFT JOIN fund_directory d USING (scheme_code)
WHERE requested_code IN (SELECT scheme_code FROM fund_directory)
