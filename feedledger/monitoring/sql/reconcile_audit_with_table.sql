-- uses: audit_runs
WITH audited AS (
  SELECT feed_id, run_date, arg_max(loaded, co_controle_execucao) AS audited_rows
  FROM audit_runs WHERE outcome = 'loaded' GROUP BY ALL
), held AS (
  SELECT feed_id, dt_referencia::DATE AS run_date, count(*) AS n FROM stored_quotes WHERE run_date IS NOT NULL
  GROUP BY ALL
)
SELECT feed_id, run_date, audited_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN n > 0 AND audited_rows IS NULL THEN 'unaudited' WHEN audited_rows > 0 AND n IS NULL THEN 'lost'
            WHEN n <> audited_rows THEN 'count_differs' END AS finding
FROM audited FULL JOIN held USING (feed_id, run_date) WHERE finding IS NOT NULL
