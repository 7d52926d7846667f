-- uses: audit_runs
SELECT CASE grouping(month_start, feed_id) WHEN 0 THEN 'feed' WHEN 1 THEN 'month' ELSE 'all' END AS total_level,
       month_start, feed_id, count(*) AS runs, count(*) FILTER (outcome = 'loaded') AS loaded_runs,
       count(*) FILTER (outcome = 'failed') AS failed_runs, count(*) FILTER (outcome = 'missing') AS missing_runs,
       coalesce(sum(loaded), 0)::BIGINT AS rows_loaded
FROM (SELECT *, date_trunc('month', run_date)::DATE AS month_start FROM audit_runs)
GROUP BY ROLLUP (month_start, feed_id)
