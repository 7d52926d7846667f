-- uses: closes
WITH placed AS (
  SELECT feed_id, close_rate, median(close_rate::DECIMAL(24, 9)) OVER market AS middle
  FROM closes WINDOW market AS (PARTITION BY co_moeda, quote_date) QUALIFY count(*) OVER market >= 3
), gaps AS (
  SELECT feed_id, (close_rate - middle) / middle AS gap, abs(close_rate - middle) * 50 > middle AS outlier FROM placed
)
SELECT feed_id, count(*) AS compared_closes, count(*) FILTER (outlier) AS outlier_closes,
       avg(gap) FILTER (NOT outlier) AS mean_gap, max(abs(gap)) AS widest_gap
FROM gaps GROUP BY ALL
