-- uses: audit_runs
SELECT feed_id, run_date, count(*) OVER feed_day AS attempts,
       count(*) FILTER (outcome = 'failed') OVER feed_day AS failures,
       co_controle_execucao, dt_execucao, outcome, deleted, loaded
FROM audit_runs WINDOW feed_day AS (PARTITION BY feed_id, run_date)
QUALIFY co_controle_execucao = max(co_controle_execucao) OVER feed_day
