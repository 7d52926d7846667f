-- The audit rows that are runs, with their day, outcome and counts.
SELECT *,
       CASE WHEN no_arquivo SIMILAR TO '\d{8}\.csv' AND no_arquivo NOT LIKE '0000%'
            THEN try_strptime(no_arquivo, '%Y%m%d.csv')::DATE END AS run_date,
       try_cast(regexp_extract(ds_observacao, '^(\d{1,9}) registros deletados, \d{1,9} carregados$',
          1) AS BIGINT) AS deleted,
       try_cast(regexp_extract(ds_observacao, '^\d{1,9} registros deletados, (\d{1,9}) carregados$', 1)
                || regexp_extract(ds_observacao, '^Sucesso: (\d{1,9}) registros carregados$', 1) AS BIGINT) AS loaded,
       CASE WHEN loaded IS NOT NULL THEN 'loaded' WHEN starts_with(ds_observacao, 'Erro ao carregar: ') THEN 'failed'
            WHEN ds_observacao = 'Arquivo não encontrado no Banco Central' THEN 'missing' END AS outcome
FROM audit_log WHERE run_date IS NOT NULL AND outcome IS NOT NULL
