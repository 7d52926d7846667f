-- uses: closes
SELECT feed_id, co_moeda, date_trunc('month', quote_date)::DATE AS month_start, count(*) AS closes,
       first(close_rate ORDER BY quote_date) AS first_close, last(close_rate ORDER BY quote_date) AS last_close,
       min(close_rate) AS low_close, max(close_rate) AS high_close, avg(close_rate) AS mean_close
FROM closes GROUP BY ALL
