SELECT * FROM stored_quotes s
WHERE NOT EXISTS (FROM staged_quotes b WHERE b.feed_id = s.feed_id AND b.run_date = s.dt_referencia::DATE)
