-- uses: json_fields
SELECT snapshot_id, record_no, field_name, field_value FROM json_fields
