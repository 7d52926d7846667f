-- uses: json_fields
WITH steps AS (
  SELECT *, lag(snapshot_id) OVER polls AS previous_snapshot_id, lag(keys) OVER polls AS previous_keys
  FROM (SELECT endpoint_id, snapshot_id, fetched_at, list(DISTINCT field_name) AS keys FROM json_fields GROUP BY ALL)
  WINDOW polls AS (PARTITION BY endpoint_id ORDER BY fetched_at, snapshot_id)
)
SELECT endpoint_id, snapshot_id, field_name, previous_snapshot_id,
       if(list_contains(keys, field_name), 'added', 'removed') AS change_kind
FROM (SELECT *, unnest(keys || previous_keys) AS field_name FROM steps)
WHERE list_contains(keys, field_name) <> list_contains(previous_keys, field_name)
