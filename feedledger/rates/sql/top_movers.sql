-- uses: monthly_rates
WITH moves AS (
  SELECT *, (first_close::DECIMAL(38, 8) * 100000000)::HUGEINT AS opening,
         (last_close::DECIMAL(38, 8) * 100000000)::HUGEINT - opening AS move,
         (2 * abs(move) * 1000000 + opening) // (2 * opening) AS millionths
  FROM monthly_rates WHERE closes >= 2
)
SELECT feed_id, month_start,
       (row_number() OVER (PARTITION BY feed_id, month_start ORDER BY millionths DESC, co_moeda))::INT AS move_rank,
       co_moeda, sign(move) * millionths / 1e6 AS relative_change
FROM moves QUALIFY move_rank <= 3
