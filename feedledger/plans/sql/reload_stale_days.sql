-- uses: reconcile_files_with_table, newest_files
SELECT feed_id, run_date, fetch_id, stored_rows AS deleted, file_rows AS loaded
FROM reconcile_files_with_table JOIN newest_files USING (feed_id, run_date) WHERE needs_reload
