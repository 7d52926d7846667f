-- uses: typed_lines
SELECT feed_id, run_date, extracted_at, co_moeda, dt_referencia, tp_moeda, no_moeda,
       numbers[1]::DOUBLE AS tx_compra, numbers[2]::DOUBLE AS tx_venda,
       numbers[3]::DOUBLE AS par_compra, numbers[4]::DOUBLE AS par_venda
FROM typed_lines WHERE fetch_id IS NULL
QUALIFY NOT bool_or(bad_date OR list_count(numbers) < list_count(rate_texts))
            OVER (PARTITION BY feed_id, run_date, extracted_at)
    AND NOT incomplete
