-- uses: newest_files
SELECT later.feed_id, later.run_date, later.fetch_id, min(earlier.run_date) AS first_run_date
FROM newest_files later JOIN newest_files earlier USING (feed_id, content)
WHERE octet_length(content) > 0 AND earlier.run_date < later.run_date GROUP BY ALL
