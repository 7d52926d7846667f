SELECT date_trunc('hour', fetched_at) AS hour_start,
       CASE WHEN http_status = 200 THEN 'ok' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status IS NULL THEN 'transport_error' ELSE 'http_error' END AS status,
       count(*) AS fetches, coalesce(sum(octet_length(content)), 0)::BIGINT AS byte_count,
       count(*) FILTER (coalesce(octet_length(content), 0) = 0) AS empty_responses
FROM quote_fetches GROUP BY ALL
