-- Each feed-day's most recently downloaded file.
SELECT * FROM quote_fetches WHERE http_status = 200
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
