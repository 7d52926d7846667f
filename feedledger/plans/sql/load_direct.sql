-- uses: typed_lines
WITH loads AS (
  SELECT * FROM quote_fetches q
  WHERE http_status = 200 AND NOT EXISTS (
    FROM typed_lines l
    WHERE l.fetch_id = q.fetch_id AND (bad_date OR bad_rate OR NOT incomplete AND (bad_code OR too_long)))
)
SELECT * FROM stored_quotes s
WHERE NOT EXISTS (FROM loads r WHERE r.feed_id = s.feed_id AND r.run_date = s.dt_referencia::DATE)
UNION ALL
SELECT feed_id, co_moeda, dt_referencia, NULL, tp_moeda, no_moeda, tx_compra, tx_venda, par_compra, par_venda
FROM typed_lines l SEMI JOIN loads USING (fetch_id)
WHERE NOT incomplete AND NOT EXISTS (
  FROM loads r
  WHERE r.feed_id = l.feed_id AND r.run_date = l.dt_referencia
    AND (r.fetched_at, r.fetch_id) > (l.fetched_at, l.fetch_id))
