-- A float times 1e8 is exact as a double, so this is the float's exact value to eight places.
WITH fitted AS (
  SELECT *, [tx_compra, tx_venda, par_compra, par_venda] AS floats,
         [CASE WHEN abs(rate) < 1e7 THEN (round(rate::DOUBLE * 1e8)::BIGINT * 0.00000001)::DECIMAL(15, 8) END
          FOR rate IN floats] AS rates
  FROM staged_quotes
)
SELECT feed_id, run_date, co_moeda, dt_referencia, dt_execucao_dag, tp_moeda, no_moeda,
       rates[1] AS tx_compra, rates[2] AS tx_venda, rates[3] AS par_compra, rates[4] AS par_venda,
       CASE WHEN co_moeda IS NULL THEN 'null_code' WHEN length(tp_moeda) > 3 THEN 'long_type'
            WHEN length(no_moeda) > 3 THEN 'long_symbol'
            WHEN list_count(rates) < list_count(floats) THEN 'unfit_rate' END AS violation
FROM fitted
