-- uses: typed_lines
SELECT * FROM stored_quotes s
WHERE NOT EXISTS (FROM raw_quotes b WHERE b.feed_id = s.feed_id AND b.run_date = s.dt_referencia::DATE)
UNION ALL
SELECT feed_id, co_moeda, dt_referencia, dt_execucao_dag, tp_moeda, no_moeda, tx_compra, tx_venda, par_compra, par_venda
FROM typed_lines WHERE fetch_id IS NULL
QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY feed_id, run_date) AND reason IS NULL
