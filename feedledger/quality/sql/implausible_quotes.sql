WITH priced AS (
  SELECT *, CASE WHEN tx_compra <= 0 OR tx_venda <= 0 OR par_compra <= 0 OR par_venda <= 0 THEN 'not_positive'
                 WHEN tx_compra > tx_venda OR par_compra > par_venda THEN 'crossed' END AS own_finding,
         CASE WHEN own_finding IS NULL AND dt_referencia IS NOT NULL
              AND tx_compra + tx_venda + par_compra + par_venda > 0
              THEN CASE tp_moeda WHEN 'A' THEN tx_venda::DOUBLE * par_compra WHEN 'B' THEN tx_venda / par_venda END
         END AS price
  FROM stored_quotes
)
SELECT * EXCLUDE (own_finding, price),
       coalesce(own_finding, if(count(price) OVER feed_day >= 3
          AND round(abs(price / median(price) OVER feed_day - 1), 14) > 0.01,
                                'off_parity', NULL)) AS finding
FROM priced WINDOW feed_day AS (PARTITION BY feed_id, dt_referencia::DATE) QUALIFY finding IS NOT NULL
