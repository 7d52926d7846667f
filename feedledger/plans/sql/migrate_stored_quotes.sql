SELECT dt_referencia::DATE AS quote_date, count(*) AS row_count, count(DISTINCT feed_id) AS feed_count,
       count(*) - count(dt_execucao_dag) AS unstamped_rows,
       sum(tx_compra)::DECIMAL(25, 8) AS sum_tx_compra, sum(tx_venda)::DECIMAL(25, 8) AS sum_tx_venda
FROM stored_quotes GROUP BY ALL
