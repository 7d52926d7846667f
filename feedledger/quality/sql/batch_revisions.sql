-- uses: typed_lines
WITH steps AS (
  SELECT *, lag(extracted_at) OVER (PARTITION BY feed_id, run_date ORDER BY extracted_at) AS previous_extracted_at
  FROM (SELECT DISTINCT feed_id, run_date, extracted_at FROM raw_quotes) QUALIFY previous_extracted_at IS NOT NULL
), codes AS (
  SELECT feed_id, run_date, extracted_at AS batch, co_moeda,
         list_sort(list(DISTINCT (tp_moeda, no_moeda, rates))) AS quotes
  FROM typed_lines WHERE fetch_id IS NULL AND co_moeda IS NOT NULL GROUP BY ALL
), later AS (
  SELECT * FROM steps JOIN codes USING (feed_id, run_date) WHERE batch = extracted_at
), earlier AS (
  SELECT * FROM steps JOIN codes USING (feed_id, run_date) WHERE batch = previous_extracted_at
)
SELECT feed_id, run_date, extracted_at, co_moeda, previous_extracted_at,
       CASE WHEN earlier.quotes IS NULL THEN 'added' WHEN later.quotes IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind
FROM later FULL JOIN earlier USING (feed_id, run_date, extracted_at, previous_extracted_at, co_moeda)
WHERE later.quotes IS DISTINCT FROM earlier.quotes
