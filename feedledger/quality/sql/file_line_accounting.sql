-- uses: typed_lines
SELECT fetch_id, feed_id, run_date, count(line_no) AS lines_read, count(*) FILTER (reason LIKE 'bad%') AS bad_lines,
       count(*) FILTER (reason = 'incomplete') AS incomplete_lines, count(*) FILTER (reason = 'too_long') AS long_lines,
       count(*) FILTER (reason = 'other_day') AS other_day_lines, count(line_no) - count(reason) AS loadable_lines,
       count(line_no) - count(DISTINCT line_text) AS repeated_lines
FROM quote_fetches LEFT JOIN typed_lines USING (fetch_id, feed_id, run_date) WHERE http_status = 200 GROUP BY ALL
