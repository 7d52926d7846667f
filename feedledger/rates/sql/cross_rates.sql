-- uses: closes
WITH latest AS (SELECT * FROM closes QUALIFY quote_date = max(quote_date) OVER (PARTITION BY feed_id))
SELECT feed_id, a.co_moeda AS from_code, b.co_moeda AS to_code, quote_date, a.close_rate / b.close_rate AS cross_rate
FROM latest a JOIN latest b USING (feed_id, quote_date) WHERE a.co_moeda <> b.co_moeda
