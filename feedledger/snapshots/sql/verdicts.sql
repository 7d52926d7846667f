-- Every snapshot with its elements, their number and its verdict.
SELECT snapshot_id, endpoint_id, fetched_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
            THEN json_extract(body, '$[*]') END END AS elements,
       len(elements) AS qtd, if(qtd >= 1000, 'valido', 'nvalido') AS verdict
FROM api_snapshots
