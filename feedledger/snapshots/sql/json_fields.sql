-- The top-level keys of every record, with the text and JSON type of their last value.
-- uses: json_records
SELECT * FROM (
  SELECT * EXCLUDE (record), generate_subscripts(json_keys(record), 1) AS place,
         unnest(json_keys(record)) AS field_name,
         unnest(json_extract_string(record, '$.*')) AS field_value, unnest(json_type(record, '$.*')) AS kind
  FROM json_records)
QUALIFY place = max(place) OVER (PARTITION BY snapshot_id, record_no, field_name)
