-- uses: verdicts, keyed_records
WITH steps AS (
  SELECT endpoint_id, snapshot_id,
         lag(snapshot_id) OVER (PARTITION BY endpoint_id ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
  FROM verdicts WHERE verdict = 'valido' QUALIFY previous_snapshot_id IS NOT NULL
), later AS (
  SELECT s.*, report_date, fields FROM steps s JOIN keyed_records r ON r.snapshot_id = s.snapshot_id
), earlier AS (
  SELECT s.*, report_date, fields FROM steps s JOIN keyed_records r ON r.snapshot_id = s.previous_snapshot_id
)
SELECT endpoint_id, snapshot_id, report_date, previous_snapshot_id,
       CASE WHEN earlier.fields IS NULL THEN 'inserted' WHEN later.fields IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind
FROM later FULL JOIN earlier USING (endpoint_id, snapshot_id, previous_snapshot_id, report_date)
WHERE later.fields IS DISTINCT FROM earlier.fields
