-- uses: feed_manifest, newest_files, typed_lines
WITH counted AS (
  SELECT feed_id, run_date, no_arquivo, arrived,
         (SELECT count(*) FROM stored_quotes s
            WHERE s.feed_id = f.feed_id AND s.dt_referencia::DATE = f.run_date) AS deleted,
         (SELECT count(*) FROM typed_lines l WHERE l.fetch_id = f.fetch_id AND reason IS NULL) AS loaded
  FROM feed_manifest LEFT JOIN newest_files f USING (feed_id, run_date)
)
SELECT * EXCLUDE (arrived),
       if(arrived, deleted || ' registros deletados, ' || loaded || ' carregados',
          'Arquivo não encontrado no Banco Central') AS ds_observacao
FROM counted
