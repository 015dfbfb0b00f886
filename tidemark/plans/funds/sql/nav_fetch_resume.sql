-- uses: scheme_master, nav_responses
WITH chosen AS (
    SELECT *, count(*) OVER (PARTITION BY requested_code) AS n_attempts
    FROM nav_responses
    QUALIFY row_number() OVER (
        PARTITION BY requested_code ORDER BY usable DESC, fetched_at DESC, fetch_id DESC
    ) = 1
)
SELECT m.scheme_code, m.url, coalesce(n_attempts, 0) AS n_attempts, fetch_id,
       CASE WHEN fetch_id IS NULL THEN 'unanswered'
            WHEN usable THEN 'ok'
            WHEN http_status = 200 THEN 'bad_body'
            ELSE 'request_failed' END AS outcome,
       CASE WHEN usable THEN len(items)::INTEGER END AS n_items
FROM (SELECT DISTINCT scheme_code, url FROM scheme_master) m
LEFT JOIN chosen ON requested_code = m.scheme_code
