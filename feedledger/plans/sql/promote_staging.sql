-- uses: accepted_batches
SELECT * FROM stored_quotes UNION ALL BY NAME SELECT * EXCLUDE (run_date) FROM accepted_batches
