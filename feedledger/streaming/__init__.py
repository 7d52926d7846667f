"""Streaming jobs that ingest CSV, JSON or Parquet files on arrival instead of on a daily or hourly schedule.

No job uses a watermark, so late data is never dropped. The output tables are the same regardless of
arrival order, batching or restarts.
"""
