-- uses: closes
WITH points AS (
  SELECT *, ln(close_rate) AS y, quote_date - max(quote_date) OVER (PARTITION BY feed_id, co_moeda) - 1 AS x FROM closes
)
SELECT feed_id, co_moeda, count(*) AS closes, exp(regr_slope(y, x)) AS daily_factor,
       max(quote_date) + 1 AS forecast_date, exp(regr_intercept(y, x)) AS forecast_rate
FROM points GROUP BY ALL HAVING count(*) >= 10
