-- uses: closes
SELECT feed_id, co_moeda, quote_date + age::INT AS calendar_date, close_rate, quote_date, age > 0 AS carried
FROM (SELECT *, unnest(range(8)) AS age FROM closes)
WHERE calendar_date <= (SELECT max(quote_date) FROM closes)
QUALIFY age = min(age) OVER (PARTITION BY feed_id, co_moeda, calendar_date)
