-- The lines of every downloaded file, with their fields as written.
WITH texts AS (
  SELECT *, array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
  FROM quote_fetches WHERE http_status = 200
), files AS (
  SELECT *, [line FOR line IN string_split_regex(text, '[\r\n]') IF replace(line, ' ', '') <> ''] AS lines FROM texts
), lines AS (
  SELECT fetch_id, feed_id, run_date, fetched_at, generate_subscripts(lines, 1)::INT AS line_no,
         unnest(lines) AS line_text
  FROM files
)
SELECT * EXCLUDE (f), nullif(f[1], '') AS dt_referencia, nullif(f[2], '') AS co_moeda,
       nullif(f[3], '') AS tp_moeda, nullif(f[4], '') AS no_moeda, nullif(f[5], '') AS tx_compra,
       nullif(f[6], '') AS tx_venda, nullif(f[7], '') AS par_compra, nullif(f[8], '') AS par_venda
FROM (SELECT *, string_split(line_text, ';') AS f FROM lines)
