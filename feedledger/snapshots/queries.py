"""Snapshot jobs and reports, exposed as named queries over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedledger.session import new_scratch_path
from feedledger.snapshots import columns, freshness, polls, records, validator
from feedledger.sources.fetch import recorded_poll_transport
from feedledger.sources.tables import read_table, table_path

POLL_TIME = datetime(2025, 9, 1, 0, 30)
LAST_POLL_DAY = datetime(2025, 8, 30, 0, 30)


def poll_endpoints(
    spark: SparkSession, data_dir: str, now: datetime = POLL_TIME
) -> DataFrame:
    """Run one hourly poll against recorded snapshots, and return each endpoint's stored response and verdict."""
    endpoints_df = read_table(spark, data_dir, "endpoints")
    transport = recorded_poll_transport(
        endpoints_df, read_table(spark, data_dir, "api_snapshots"), now
    )
    result = validator.poll_endpoints(
        spark, endpoints_df, transport, new_scratch_path(spark, "snapshots")
    )
    return result.all.select(
        "endpoint_id", "url", "fetched_at", "http_status", "sha256", "qtd", "verdict"
    )


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each polled response with its record count and verdict."""
    source = table_path(data_dir, "api_snapshots")
    return validator.run_validation(
        spark, source, new_scratch_path(spark, "verdicts")
    ).all.drop("fetched_at")


def invalid_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive invalid snapshots into incidents, with their recovery times."""
    return polls.find_incidents(read_table(spark, data_dir, "api_snapshots"))


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of hours in which an endpoint was not polled."""
    return polls.find_polling_gaps(read_table(spark, data_dir, "api_snapshots"))


def endpoint_coverage(
    spark: SparkSession, data_dir: str, since: datetime = LAST_POLL_DAY
) -> DataFrame:
    """Classify each endpoint as healthy, failing, overdue, never polled or retired."""
    return polls.compute_endpoint_coverage(
        read_table(spark, data_dir, "endpoints"),
        read_table(spark, data_dir, "api_snapshots"),
        since,
    )


def snapshot_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how recent each response's daily records are, and how many days are missing."""
    return freshness.compute_freshness(read_table(spark, data_dir, "api_snapshots"))


def snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every record into one row per field name and value."""
    return columns.explode_record_fields(read_table(spark, data_dir, "api_snapshots"))


def snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's columns by null count and value type."""
    return columns.profile_endpoint_columns(
        read_table(spark, data_dir, "api_snapshots")
    )


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to or removed from each endpoint's responses."""
    return columns.detect_schema_drift(read_table(spark, data_dir, "api_snapshots"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records inserted, updated and deleted between successive valid snapshots."""
    return records.detect_record_changes(read_table(spark, data_dir, "api_snapshots"))


def padded_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid snapshots whose count includes duplicate or unkeyed elements, and revalidate without them."""
    return records.find_padded_snapshots(read_table(spark, data_dir, "api_snapshots"))


def merge_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each endpoint's latest records, merged from its valid snapshots only."""
    return records.merge_snapshots(
        spark, table_path(data_dir, "api_snapshots"), new_scratch_path(spark, "records")
    )
