-- uses: typed_lines
WITH lines AS (
  SELECT *, [CASE WHEN abs(try_cast(number AS FLOAT)) < 1e7
                  THEN (round(number::FLOAT::DOUBLE * 1e8)::BIGINT * 0.00000001)::DECIMAL(15, 8) END
             FOR number IN numbers] AS staged
  FROM typed_lines
), loads AS (
  SELECT * FROM quote_fetches q
  WHERE http_status = 200 AND NOT EXISTS (
    FROM lines l
    WHERE l.fetch_id = q.fetch_id AND (co_moeda IS NULL OR too_long OR list_count(staged) < list_count(numbers)))
)
SELECT * FROM stored_quotes s
WHERE NOT EXISTS (FROM loads r WHERE r.feed_id = s.feed_id AND r.run_date = s.dt_referencia::DATE)
UNION ALL
SELECT feed_id, co_moeda, dt_referencia, dt_execucao_dag, tp_moeda, no_moeda, staged[1], staged[2], staged[3], staged[4]
FROM lines l SEMI JOIN loads USING (fetch_id)
WHERE NOT EXISTS (
  FROM loads r
  WHERE r.feed_id = l.feed_id AND r.run_date = l.dt_referencia
    AND (r.fetched_at, r.fetch_id) > (l.fetched_at, l.fetch_id))
