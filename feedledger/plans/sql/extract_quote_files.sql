-- uses: file_fields
SELECT * EXCLUDE (fetched_at, line_no, line_text)
         REPLACE (CASE WHEN co_moeda SIMILAR TO ' *[+-]?\d+ *' THEN try_cast(co_moeda AS INT) END AS co_moeda)
FROM file_fields
