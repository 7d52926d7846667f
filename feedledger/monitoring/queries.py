"""Monitoring reports exposed as named queries over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedledger.monitoring import arrivals, runs
from feedledger.plans.queries import FIRST_DAY, LAST_DAY
from feedledger.sources.tables import read_table


def latest_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current load status of every daily file."""
    return runs.get_latest_runs(read_table(spark, data_dir, "audit_log"))


def reconcile_audit_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed-days whose stored row count does not match the audit log."""
    audit_log = read_table(spark, data_dir, "audit_log")
    quotes = read_table(spark, data_dir, "stored_quotes")
    return runs.find_audit_discrepancies(audit_log, quotes)


def run_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, failed and missing runs by month and feed, with totals."""
    return runs.summarize_outcomes(read_table(spark, data_dir, "audit_log"))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group load failures by normalized error message."""
    return runs.summarize_failure_causes(read_table(spark, data_dir, "audit_log"))


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed load with the next successful run and the time to recovery."""
    return runs.find_recoveries(read_table(spark, data_dir, "audit_log"))


def missing_file_streaks(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each feed's outages: streaks of consecutive weekdays without a file."""
    feeds = read_table(spark, data_dir, "feeds")
    fetches = read_table(spark, data_dir, "quote_fetches")
    return arrivals.find_outages(feeds, fetches, first_day, last_day)


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file arrival delays and failed fetch attempts for each feed."""
    return arrivals.summarize_arrival_delays(
        read_table(spark, data_dir, "quote_fetches")
    )
