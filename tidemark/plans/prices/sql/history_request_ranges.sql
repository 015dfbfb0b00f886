-- uses: instrument_master, parsed_chunks
WITH requests AS (
    SELECT instrument_token, make_date(first_year, 1, 1) AS from_date,
           make_date(first_year + 5, 1, 1) AS to_date, tradingsymbol
    FROM (SELECT *, unnest(range(2001, 2026, 5)) AS first_year FROM instrument_master)
    WHERE is_primary
)
SELECT r.*, count(usable) AS n_attempts, coalesce(bool_or(usable), false) AS is_done
FROM requests r LEFT JOIN parsed_chunks USING (instrument_token, from_date, to_date)
GROUP BY ALL
