WITH RECURSIVE symbols AS (
  SELECT DISTINCT feed_id, co_moeda, no_moeda FROM stored_quotes WHERE no_moeda <> ''
), links AS (
  SELECT DISTINCT feed_id, a.co_moeda AS here, b.co_moeda AS there
  FROM symbols a JOIN symbols b USING (feed_id, no_moeda)
), reach(feed_id, co_moeda, reached) AS (
  SELECT DISTINCT feed_id, co_moeda, co_moeda FROM stored_quotes
  UNION
  SELECT feed_id, co_moeda, there FROM reach JOIN links USING (feed_id) WHERE here = reached
)
SELECT feed_id, co_moeda, min(reached) AS root_code, count(*) AS code_count FROM reach GROUP BY ALL
