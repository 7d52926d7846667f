-- uses: closes
WITH placed AS (
  SELECT *, median(close_rate::DECIMAL(24, 9)) OVER (PARTITION BY co_moeda, quote_date) AS middle FROM closes
)
SELECT co_moeda, quote_date, count(*) AS feed_count, max(middle)::DOUBLE AS consensus_rate,
       min(close_rate) AS low_close,
       max(close_rate) AS high_close, count(*) FILTER (abs(close_rate - middle) * 50 > middle) AS outlier_feeds
FROM placed GROUP BY ALL
