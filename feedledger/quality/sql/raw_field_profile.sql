-- uses: raw_cells
SELECT feed_id, field_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (bad) AS bad_count, count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM raw_cells GROUP BY ALL
