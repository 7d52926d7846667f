-- uses: keyed_records
SELECT endpoint_id, report_date, snapshot_id, fields['visit_count'] AS visit_count,
       fields['repair_count'] AS repair_count,
       min(fetched_at) OVER (PARTITION BY endpoint_id, report_date) AS first_seen_at
FROM keyed_records
QUALIFY row_number() OVER (PARTITION BY endpoint_id, report_date ORDER BY fetched_at DESC, snapshot_id DESC) = 1
