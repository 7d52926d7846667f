WITH attempts AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at, fetch_id) AS attempt,
         greatest((epoch_us(fetched_at) - epoch_us(run_date + INTERVAL 20 HOUR)) // 1000000, 0) AS waited
  FROM quote_fetches
), days AS (
  SELECT feed_id, run_date, min(attempt - 1) FILTER (http_status = 200) AS vain,
         min(waited) FILTER (http_status = 200) AS delay
  FROM attempts GROUP BY ALL
)
SELECT feed_id, count(*) AS tried_days, count(delay) AS arrived_days, count(*) FILTER (delay > 3600) AS late_days,
       coalesce(sum(vain), 0)::BIGINT AS failed_attempts, median(delay) AS median_delay, max(delay) AS max_delay
FROM days GROUP BY ALL
