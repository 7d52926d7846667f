-- Every text field of every raw row, null if blank, and whether it is bad.
SELECT feed_id, field_name,
       if(field_name LIKE '%moeda' OR trim(written, ' ') <> '', nullif(written, ''), NULL) AS text,
       text IS NOT NULL AND CASE
         WHEN field_name LIKE '%moeda' THEN length(text) > 3
         WHEN field_name = 'dt_referencia'
           THEN text NOT SIMILAR TO ' *\d{1,2}/\d{1,2}/\d{4} *' OR coalesce(year(try_strptime(text, '%d/%m/%Y')), 0) < 1
         ELSE text NOT SIMILAR TO ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *'
              OR try_cast(replace(text, ',', '.') AS DECIMAL(15, 8)) IS NULL
       END AS bad
FROM raw_quotes UNPIVOT INCLUDE NULLS (
  written FOR field_name IN (dt_referencia, tp_moeda, no_moeda, tx_compra, tx_venda, par_compra, par_venda))
