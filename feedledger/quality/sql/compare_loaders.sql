-- uses: typed_lines
SELECT feed_id, run_date, extracted_at, count(*) AS rows_read,
       if(bool_or(bad_date OR bad_rate OR too_long AND NOT incomplete), NULL,
          count(*) FILTER (NOT incomplete)) AS strict_rows,
       if(bool_or(co_moeda IS NULL OR too_long OR list_count(rates) < list_count(numbers)), NULL,
          count(*)) AS lenient_rows
FROM typed_lines WHERE fetch_id IS NULL GROUP BY ALL HAVING strict_rows IS DISTINCT FROM lenient_rows
