"""Output sinks: Parquet batches, date-partitioned tables, the audit log and relational databases."""
