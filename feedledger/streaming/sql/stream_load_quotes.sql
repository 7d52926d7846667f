-- uses: newest_files, typed_lines
SELECT * FROM stored_quotes s
WHERE NOT EXISTS (FROM newest_files f WHERE f.feed_id = s.feed_id AND f.run_date = s.dt_referencia::DATE)
UNION ALL
SELECT feed_id, co_moeda, dt_referencia, dt_execucao_dag, tp_moeda, no_moeda, tx_compra, tx_venda, par_compra, par_venda
FROM typed_lines SEMI JOIN newest_files USING (fetch_id) WHERE reason IS NULL
