-- uses: json_records, json_fields
SELECT endpoint_id, field_name, records, count(*) FILTER (kind = 'VARCHAR') AS strings,
       records - count(*) FILTER (kind <> 'NULL') AS nulls, count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL')) AS others
FROM json_fields JOIN (SELECT endpoint_id, count(*) AS records FROM json_records GROUP BY ALL) USING (endpoint_id)
GROUP BY endpoint_id, field_name, records
