-- uses: file_fields
WITH cells AS (
  SELECT fetch_id, field_name, nullif(trim(written, ' '), '') AS text
  FROM file_fields UNPIVOT INCLUDE NULLS (
    written FOR field_name IN (dt_referencia, co_moeda, tp_moeda, no_moeda, tx_compra, tx_venda, par_compra, par_venda))
)
SELECT fetch_id, field_name,
       CASE WHEN count(text) = 0 THEN 'empty' WHEN bool_and(text SIMILAR TO '[+-]?\d+') THEN 'integer'
            WHEN bool_and(text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count(text) AS null_count
FROM cells GROUP BY ALL
