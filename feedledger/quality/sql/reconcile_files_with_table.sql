-- uses: newest_files, typed_lines
WITH filed AS (
  SELECT feed_id, run_date, co_moeda, count(*) AS in_file, max(tx_venda)::DECIMAL(30, 8) AS file_rate
  FROM typed_lines SEMI JOIN newest_files USING (fetch_id) WHERE reason IS NULL GROUP BY ALL
), held AS (
  SELECT feed_id, dt_referencia::DATE AS run_date, co_moeda, count(*) AS in_table, max(tx_venda) AS stored_rate
  FROM stored_quotes GROUP BY ALL
), codes AS (
  SELECT * FROM filed FULL JOIN held USING (feed_id, run_date, co_moeda)
)
SELECT feed_id, run_date, coalesce(sum(in_file), 0)::BIGINT AS file_rows,
       coalesce(sum(in_table), 0)::BIGINT AS stored_rows,
       count(in_file) FILTER (in_table IS NULL) AS only_in_file,
       count(in_table) FILTER (in_file IS NULL) AS only_in_table,
       count(in_file + in_table)
         FILTER (stored_rate IS NULL OR abs(stored_rate - file_rate) * 1000000 > abs(file_rate)) AS changed_codes,
       file_rows <> stored_rows OR greatest(only_in_file, only_in_table, changed_codes) > 0 AS needs_reload
FROM newest_files LEFT JOIN codes USING (feed_id, run_date) GROUP BY feed_id, run_date
