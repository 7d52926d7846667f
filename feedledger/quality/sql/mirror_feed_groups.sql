WITH RECURSIVE files AS (
  SELECT DISTINCT feed_id, run_date, content FROM quote_fetches WHERE http_status = 200 AND octet_length(content) > 0
), links AS (
  SELECT DISTINCT a.feed_id AS here, b.feed_id AS there FROM files a JOIN files b USING (run_date, content)
), reach(feed_id, reached) AS (
  SELECT DISTINCT feed_id, feed_id FROM quote_fetches
  UNION
  SELECT feed_id, there FROM reach JOIN links ON here = reached
)
SELECT feed_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
