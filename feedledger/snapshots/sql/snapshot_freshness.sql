-- uses: verdicts, json_fields
WITH days AS (
  SELECT snapshot_id, try_cast(field_value[:10] AS DATE) AS day, count(*) AS records
  FROM json_fields
  WHERE field_name = 'report_date' AND field_value[:10] SIMILAR TO '\d{4}-\d\d-\d\d' AND field_value[:4] <> '0000'
  GROUP BY ALL HAVING day IS NOT NULL
), gaps AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY snapshot_id ORDER BY day) - 1, 0) AS gap FROM days
)
SELECT snapshot_id, endpoint_id, (qtd - coalesce(sum(records), 0))::BIGINT AS undated_elements,
       min(day) AS first_day, max(day) AS last_day, sum(gap)::INT AS missing_days, max(gap)::INT AS longest_gap,
       (fetched_at::DATE - max(day))::INT AS age_days
FROM verdicts LEFT JOIN gaps USING (snapshot_id)
WHERE qtd IS NOT NULL GROUP BY snapshot_id, endpoint_id, fetched_at, qtd
