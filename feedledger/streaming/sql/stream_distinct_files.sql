SELECT DISTINCT feed_id, run_date, sha256(coalesce(content, ''::BLOB)) AS sha256,
                coalesce(octet_length(content), 0) AS byte_count
FROM quote_fetches WHERE http_status = 200
