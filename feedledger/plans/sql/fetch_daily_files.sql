-- uses: feed_manifest
SELECT feed_id, run_date, url, if(fetch_id IS NULL, 404, q.http_status) AS http_status,
       CASE WHEN fetch_id IS NULL OR q.http_status = 404 THEN 'not_found' WHEN q.http_status = 200 THEN 'ok'
            WHEN q.http_status IS NULL THEN 'transport_error' ELSE 'http_error' END AS status,
       if(status = 'ok', octet_length(coalesce(content, ''::BLOB)), NULL) AS byte_count,
       if(status = 'ok', sha256(coalesce(content, ''::BLOB)), NULL) AS sha256
FROM feed_manifest LEFT JOIN quote_fetches q USING (feed_id, run_date)
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
