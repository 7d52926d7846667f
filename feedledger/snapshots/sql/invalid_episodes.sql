-- uses: verdicts
WITH placed AS (
  SELECT * EXCLUDE (elements), count(*) FILTER (verdict = 'valido') OVER polls AS valid_so_far,
         lead(fetched_at) OVER polls AS next_at, lead(verdict) OVER polls AS next_verdict
  FROM verdicts WINDOW polls AS (PARTITION BY endpoint_id ORDER BY fetched_at, snapshot_id)
)
SELECT endpoint_id, first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
       min(fetched_at) AS started_at,
       max(fetched_at) AS last_invalid_at, count(*) AS snapshots,
       max(next_at) FILTER (next_verdict = 'valido') AS recovered_at
FROM placed WHERE verdict = 'nvalido' GROUP BY endpoint_id, valid_so_far
