-- File lines and raw rows (those with no fetch_id), typed, with what is wrong in each.
-- uses: file_fields
WITH written AS (
  SELECT * FROM file_fields
  UNION ALL BY NAME
  SELECT * REPLACE (co_moeda::VARCHAR AS co_moeda) FROM raw_quotes
), trimmed AS (
  SELECT fetch_id, feed_id, run_date, fetched_at, extracted_at, line_no, line_text,
         nullif(trim(dt_referencia, ' '), '') AS date_text, nullif(trim(co_moeda, ' '), '') AS code_text,
         nullif(tp_moeda, '') AS tp_moeda, nullif(no_moeda, '') AS no_moeda,
         [nullif(trim(rate, ' '), '') FOR rate IN [tx_compra, tx_venda, par_compra, par_venda]] AS rate_texts
  FROM written
), typed AS (
  SELECT *,
         CASE WHEN date_text SIMILAR TO '\d{1,2}/\d{1,2}/\d{4}' AND date_text NOT LIKE '%/0000'
              THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS dt_referencia,
         CASE WHEN code_text SIMILAR TO '[+-]?\d+' THEN try_cast(code_text AS INT) END AS co_moeda,
         [CASE WHEN rate SIMILAR TO '[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?' THEN replace(rate, ',', '.') END
          FOR rate IN rate_texts] AS numbers,
         [try_cast(number AS DECIMAL(15, 8)) FOR number IN numbers] AS rates
  FROM trimmed
)
SELECT *, rates[1] AS tx_compra, rates[2] AS tx_venda, rates[3] AS par_compra, rates[4] AS par_venda,
       coalesce(fetched_at, extracted_at) - INTERVAL 3 HOUR AS dt_execucao_dag,
       date_text IS NOT NULL AND dt_referencia IS NULL AS bad_date,
       code_text IS NOT NULL AND co_moeda IS NULL AS bad_code,
       list_count(rates) < list_count(rate_texts) AS bad_rate,
       list_count([date_text, code_text, tp_moeda, no_moeda] || rate_texts) < 8 AS incomplete,
       coalesce(greatest(length(tp_moeda), length(no_moeda)) > 3, false) AS too_long,
       CASE WHEN bad_date THEN 'bad_date' WHEN bad_code THEN 'bad_code' WHEN bad_rate THEN 'bad_rate'
            WHEN incomplete THEN 'incomplete' WHEN too_long THEN 'too_long'
            WHEN dt_referencia <> run_date THEN 'other_day' END AS reason
FROM typed
