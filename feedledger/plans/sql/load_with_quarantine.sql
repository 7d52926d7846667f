-- uses: newest_files, typed_lines
SELECT fetch_id, line_no, feed_id, run_date, reason, line_text
FROM typed_lines SEMI JOIN newest_files USING (fetch_id) WHERE reason IS NOT NULL
