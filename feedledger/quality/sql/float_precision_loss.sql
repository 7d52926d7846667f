-- uses: typed_lines
WITH errors AS (
  SELECT co_moeda, abs(round(rate::VARCHAR::FLOAT::DOUBLE * 1e8)::BIGINT * 0.00000001 - rate) AS error
  FROM (SELECT co_moeda, unnest(rates) AS rate FROM typed_lines WHERE fetch_id IS NULL)
  WHERE co_moeda IS NOT NULL AND rate IS NOT NULL
)
SELECT co_moeda, count(*) AS rate_count, count(*) FILTER (error > 0) AS changed_count,
       max(error)::DECIMAL(15, 8) AS max_error
FROM errors GROUP BY ALL
