-- uses: verdicts
WITH responses AS (
  SELECT url, http_status, true AS recorded, if(http_status IS NULL, NULL, sha256(body)) AS sha256,
         if(http_status IS NULL, NULL, qtd) AS qtd
  FROM api_snapshots s JOIN endpoints USING (endpoint_id) JOIN verdicts USING (snapshot_id)
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY s.fetched_at DESC, snapshot_id DESC) = 1
)
SELECT endpoint_id, url, TIMESTAMP '2025-09-01 00:30:00' AS fetched_at, if(recorded, http_status, 404) AS http_status,
       sha256, qtd, if(qtd >= 1000, 'valido', 'nvalido') AS verdict
FROM endpoints LEFT JOIN responses USING (url)
