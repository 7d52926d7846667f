-- uses: closes
SELECT *, lag(close_rate) OVER series AS previous_close, lead(close_rate) OVER series AS next_close,
       CASE WHEN close_rate > 1.1 * previous_close AND close_rate > 1.1 * next_close THEN 'up'
            WHEN previous_close > 1.1 * close_rate AND next_close > 1.1 * close_rate THEN 'down' END AS direction
FROM closes WINDOW series AS (PARTITION BY feed_id, co_moeda ORDER BY quote_date) QUALIFY direction IS NOT NULL
