WITH filled AS (
  SELECT DISTINCT endpoint_id, time_bucket(INTERVAL 1 HOUR, fetched_at, INTERVAL 30 MINUTE) AS slot FROM api_snapshots
), steps AS (
  SELECT *, lead(slot) OVER (PARTITION BY endpoint_id ORDER BY slot) AS next_slot FROM filled
)
SELECT endpoint_id, slot + INTERVAL 1 HOUR AS first_slot, next_slot - INTERVAL 1 HOUR AS last_slot,
       date_diff('hour', slot, next_slot) - 1 AS missed_slots
FROM steps WHERE missed_slots > 0
