-- uses: verdicts, json_fields
WITH dates AS (SELECT snapshot_id, field_value AS day FROM json_fields WHERE field_name = 'report_date')
SELECT snapshot_id, endpoint_id, v.qtd AS elements, v.qtd - count(day) AS unkeyed,
       count(day) - count(DISTINCT day) AS repeated, count(DISTINCT day) AS qtd,
       if(count(DISTINCT day) >= 1000, 'valido', 'nvalido') AS verdict
FROM verdicts v LEFT JOIN dates USING (snapshot_id) WHERE v.verdict = 'valido'
GROUP BY snapshot_id, endpoint_id, v.qtd HAVING count(DISTINCT day) < v.qtd
