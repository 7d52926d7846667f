-- For each valid snapshot and report date, the non-null values of the last such record.
-- uses: json_fields
SELECT * FROM (
  SELECT endpoint_id, snapshot_id, fetched_at, record_no,
         max(field_value) FILTER (field_name = 'report_date') AS report_date,
         map_from_entries(list_sort(list((field_name, field_value)))) AS fields
  FROM json_fields WHERE verdict = 'valido' AND field_value IS NOT NULL GROUP BY ALL)
WHERE report_date IS NOT NULL
QUALIFY record_no = max(record_no) OVER (PARTITION BY snapshot_id, report_date)
