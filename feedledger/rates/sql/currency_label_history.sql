WITH labels AS (
  SELECT feed_id, co_moeda, dt_referencia::DATE AS day, tp_moeda, no_moeda
  FROM stored_quotes WHERE day IS NOT NULL AND tp_moeda IS NOT NULL AND no_moeda IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY feed_id, co_moeda, day ORDER BY dt_execucao_dag DESC NULLS LAST, no_moeda, tp_moeda) = 1
), starts AS (
  SELECT * FROM labels
  QUALIFY [tp_moeda, no_moeda] IS DISTINCT FROM lag([tp_moeda, no_moeda])
    OVER (PARTITION BY feed_id, co_moeda ORDER BY day)
)
SELECT feed_id, co_moeda, (row_number() OVER series)::INT AS version_no, tp_moeda, no_moeda,
       day AS valid_from, lead(day) OVER series AS valid_to
FROM starts WINDOW series AS (PARTITION BY feed_id, co_moeda ORDER BY day)
