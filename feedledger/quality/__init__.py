"""Data quality checks for each stage: downloaded files, raw batches and the target table."""
