-- uses: typed_lines
WITH counted AS (
  SELECT *,
         (SELECT count(*) FROM stored_quotes s
            WHERE s.feed_id = q.feed_id AND s.dt_referencia::DATE = q.run_date) AS held,
         (SELECT count(*) FROM typed_lines l WHERE l.fetch_id = q.fetch_id AND reason IS NULL) AS loaded
  FROM quote_fetches q
)
SELECT (SELECT coalesce(max(co_controle_execucao), 0) FROM audit_log)
         + row_number() OVER (ORDER BY fetched_at, fetch_id) AS co_controle_execucao,
       feed_id, fetched_at AS dt_execucao, strftime(run_date, '%Y%m%d.csv') AS no_arquivo,
       CASE WHEN http_status IS NULL THEN 'Erro ao carregar: ' || left(coalesce(error_text, ''), 182)
            WHEN http_status <> 200 THEN 'Arquivo não encontrado no Banco Central'
            ELSE coalesce(lag(loaded) OVER same_file, held) || ' registros deletados, ' || loaded || ' carregados'
       END AS ds_observacao
FROM counted
WINDOW same_file AS (PARTITION BY feed_id, run_date, http_status ORDER BY fetched_at, fetch_id)
