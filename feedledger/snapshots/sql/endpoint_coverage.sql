-- uses: verdicts
WITH seen AS (
  SELECT endpoint_id, count(*) AS polls, max(fetched_at) AS last_polled_at,
         max(fetched_at) FILTER (verdict = 'valido') AS last_valid_at
  FROM verdicts GROUP BY ALL
)
SELECT endpoint_id, url, coalesce(polls, 0) AS polls, last_polled_at, last_valid_at,
       CASE WHEN url IS NULL THEN 'retired'
            WHEN last_polled_at IS NULL THEN 'never_polled'
            WHEN last_polled_at < TIMESTAMP '2025-08-30 00:30:00' THEN 'overdue'
            WHEN last_valid_at >= TIMESTAMP '2025-08-30 00:30:00' THEN 'healthy'
            ELSE 'failing' END AS state
FROM endpoints FULL JOIN seen USING (endpoint_id)
