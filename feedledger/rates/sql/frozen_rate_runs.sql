-- uses: closes
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY feed_id, co_moeda ORDER BY quote_date)
            - row_number() OVER (PARTITION BY feed_id, co_moeda, close_rate ORDER BY quote_date) AS stretch
  FROM closes
)
SELECT feed_id, co_moeda, min(quote_date) AS first_day, max(quote_date) AS last_day, count(*) AS closes, close_rate
FROM placed GROUP BY feed_id, co_moeda, close_rate, stretch HAVING count(*) >= 5
