-- uses: audit_runs
SELECT f.co_controle_execucao, f.feed_id, f.run_date, r.co_controle_execucao AS recovered_by,
       (epoch_us(r.dt_execucao) - epoch_us(f.dt_execucao)) // 1000000 AS recovery_seconds
FROM audit_runs f
ASOF LEFT JOIN (FROM audit_runs WHERE outcome = 'loaded') r
  ON r.feed_id = f.feed_id AND r.run_date = f.run_date AND f.co_controle_execucao < r.co_controle_execucao
WHERE f.outcome = 'failed'
