-- uses: typed_lines
WITH winners AS (
  SELECT feed_id, co_moeda, dt_referencia AS quote_date, extracted_at, tp_moeda, no_moeda,
         tx_compra, tx_venda, par_compra, par_venda
  FROM typed_lines WHERE fetch_id IS NULL AND coalesce(reason, 'other_day') = 'other_day'
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, co_moeda, dt_referencia
    ORDER BY (extracted_at, tx_venda, tx_compra, par_venda, par_compra, no_moeda, tp_moeda) DESC) = 1
), held AS (
  SELECT feed_id, co_moeda, dt_referencia::DATE AS quote_date, count(*) AS n FROM stored_quotes GROUP BY ALL
)
SELECT winners.*, coalesce(n, 0) AS replaced, if(n IS NULL, 'inserted', 'updated') AS merge_action
FROM winners LEFT JOIN held USING (feed_id, co_moeda, quote_date)
