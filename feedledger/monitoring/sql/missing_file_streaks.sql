-- uses: feed_manifest
WITH days AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY run_date)
            - row_number() OVER (PARTITION BY feed_id, arrived ORDER BY run_date) AS stretch
  FROM feed_manifest WHERE isodow(run_date) <= 5
)
SELECT feed_id, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS missing_days,
       last_day = DATE '2025-08-29' AS still_open
FROM days WHERE NOT arrived GROUP BY feed_id, stretch
