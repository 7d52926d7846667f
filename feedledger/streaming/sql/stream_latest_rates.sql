-- uses: typed_lines
SELECT feed_id, co_moeda, run_date AS quote_date, extracted_at, tx_venda
FROM typed_lines WHERE fetch_id IS NULL AND co_moeda IS NOT NULL AND dt_referencia = run_date AND tx_venda > 0
QUALIFY row_number() OVER (PARTITION BY feed_id, co_moeda ORDER BY run_date DESC, extracted_at DESC, tx_venda DESC) = 1
