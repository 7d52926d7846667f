-- uses: closes
SELECT *, lag(close_rate) OVER series AS previous_close,
       (max(quote_date) OVER (PARTITION BY feed_id) - quote_date)::INT AS days_behind
FROM closes WINDOW series AS (PARTITION BY feed_id, co_moeda ORDER BY quote_date)
QUALIFY lead(quote_date) OVER series IS NULL
