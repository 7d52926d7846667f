-- The positive sell rate loaded last, for each feed, code and day.
SELECT feed_id, co_moeda, dt_referencia::DATE AS quote_date, tx_venda AS close_rate
FROM stored_quotes WHERE dt_referencia IS NOT NULL AND tx_venda > 0
QUALIFY row_number() OVER (
  PARTITION BY feed_id, co_moeda, quote_date ORDER BY dt_execucao_dag DESC NULLS LAST, tx_venda DESC) = 1
