-- uses: typed_lines
SELECT feed_id, run_date, extracted_at, co_moeda, dt_referencia, TIMESTAMP '2025-08-31 22:00:00' AS dt_execucao_dag,
       tp_moeda, no_moeda, numbers[1]::FLOAT AS tx_compra, numbers[2]::FLOAT AS tx_venda,
       numbers[3]::FLOAT AS par_compra, numbers[4]::FLOAT AS par_venda
FROM typed_lines WHERE fetch_id IS NULL
