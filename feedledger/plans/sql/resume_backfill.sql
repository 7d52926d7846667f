-- uses: feed_manifest, latest_run_outcomes, newest_files, typed_lines
SELECT feed_id, run_date, coalesce(outcome, 'none') AS previous_outcome, fetch_id,
       if(arrived, (SELECT count(*) FROM typed_lines l WHERE l.fetch_id = f.fetch_id AND reason IS NULL),
          NULL) AS loaded
FROM feed_manifest
LEFT JOIN latest_run_outcomes USING (feed_id, run_date)
LEFT JOIN newest_files f USING (feed_id, run_date)
WHERE outcome IS DISTINCT FROM 'loaded'
