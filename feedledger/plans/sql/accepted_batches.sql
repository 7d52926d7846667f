-- The staged rows of the batches without any violation.
-- uses: conform_staged_rows
SELECT * EXCLUDE (violation) FROM conform_staged_rows QUALIFY count(violation) OVER (PARTITION BY feed_id, run_date) = 0
