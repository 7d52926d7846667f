-- uses: file_fields
WITH latest AS (
  SELECT fetch_id FROM quote_fetches WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY run_date DESC, fetched_at DESC, fetch_id DESC) = 1
)
SELECT feed_id, line_no, * EXCLUDE (feed_id, line_no, fetched_at, line_text)
FROM file_fields SEMI JOIN latest USING (fetch_id) WHERE line_no <= 5
