SELECT feed_id, co_moeda, dt_referencia::DATE AS quote_date, * EXCLUDE (feed_id, co_moeda),
       count(*) OVER (PARTITION BY feed_id, co_moeda, quote_date) - 1 AS removed
FROM stored_quotes WHERE dt_referencia IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY feed_id, co_moeda, quote_date
  ORDER BY dt_execucao_dag DESC NULLS LAST, dt_referencia DESC, tx_venda DESC NULLS LAST, tx_compra DESC NULLS LAST,
           par_venda DESC NULLS LAST, par_compra DESC NULLS LAST, no_moeda DESC NULLS LAST,
           tp_moeda DESC NULLS LAST) = 1
