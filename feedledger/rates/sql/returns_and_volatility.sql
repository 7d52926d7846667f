-- uses: closes
WITH steps AS (
  SELECT *, ln(close_rate / lag(close_rate) OVER (PARTITION BY feed_id, co_moeda ORDER BY quote_date)) AS log_return
  FROM closes
)
SELECT *, if(count(*) OVER recent = 20, avg(close_rate) OVER recent, NULL) AS moving_mean,
       if(count(log_return) OVER recent = 20, stddev_samp(log_return) OVER recent, NULL) AS volatility
FROM steps WINDOW recent AS (PARTITION BY feed_id, co_moeda ORDER BY quote_date ROWS 19 PRECEDING)
