SELECT regexp_replace(regexp_replace(ds_observacao[19:], '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g') AS signature,
       count(*) AS failures, count(DISTINCT feed_id) AS feed_count, min(dt_execucao) AS first_seen,
       max(dt_execucao) AS last_seen
FROM audit_log WHERE starts_with(ds_observacao, 'Erro ao carregar: ') GROUP BY ALL
