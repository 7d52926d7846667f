"""Streaming jobs as named queries: each processes all available rows of a source table and returns its output."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.plans.sandbox import Sandbox
from feedledger.sinks.partitioned import PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.tables import scan_parquet
from feedledger.streaming import loader, tables
from feedledger.streaming.runner import StreamConfig


def stream_load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    config = _build_stream_config(sandbox, "quote_fetches")
    loader.start_quote_loader(
        spark, config, target, sandbox.output("audit"), sandbox.output("ledger")
    ).awaitTermination()
    return QuoteTable(spark, target).rows()


def stream_validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return the verdict table."""
    sandbox = Sandbox(spark, data_dir)
    tables.start_validator(
        spark,
        _build_stream_config(sandbox, "api_snapshots"),
        sandbox.output("verdicts"),
    ).awaitTermination()
    return scan_parquet(spark, sandbox.output("verdicts"), tables.VERDICTS_SCHEMA)


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines and return the live table of latest rates."""
    sandbox = Sandbox(spark, data_dir)
    tables.start_live_rates(
        spark, _build_stream_config(sandbox, "raw_quotes"), sandbox.output("rates")
    ).awaitTermination()
    return PartitionedTable(
        spark, sandbox.output("rates"), tables.LIVE_RATES_LAYOUT
    ).rows()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches and return the hourly counts of successful, missing and failed responses."""
    sandbox = Sandbox(spark, data_dir)
    tables.start_fetch_monitor(
        spark, _build_stream_config(sandbox, "quote_fetches"), sandbox.output("health")
    ).awaitTermination()
    return PartitionedTable(
        spark, sandbox.output("health"), tables.HOURLY_HEALTH_LAYOUT
    ).rows()


def stream_distinct_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all fetches and return the deduplicated versions of the daily files."""
    sandbox = Sandbox(spark, data_dir)
    tables.start_edition_filter(
        spark,
        _build_stream_config(sandbox, "quote_fetches"),
        sandbox.output("editions"),
    ).awaitTermination()
    return (
        PartitionedTable(spark, sandbox.output("editions"), tables.FILE_VERSIONS_LAYOUT)
        .rows()
        .drop("content")
    )


def _build_stream_config(sandbox: Sandbox, table: str) -> StreamConfig:
    return StreamConfig(sandbox.source(table), sandbox.output("checkpoint"))
