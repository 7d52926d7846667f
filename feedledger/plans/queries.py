"""Batch jobs exposed as named queries over a data directory. Each runs in a sandbox and returns its result."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE
from feedledger.operators.cleaning import on_days
from feedledger.plans import (
    backfill,
    direct,
    download,
    merges,
    quarantine,
    staged,
    transforms,
    upkeep,
)
from feedledger.plans.sandbox import Sandbox
from feedledger.schemas import FEED_DAY_KEY
from feedledger.sinks.audit import with_audit_messages
from feedledger.sinks.database import Database
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.fetch import recorded_transport
from feedledger.sources.manifest import filter_by_date_range
from feedledger.sources.tables import read_table

FIRST_DAY = date(2025, 8, 1)
LAST_DAY = date(2025, 8, 31)
RUN_DATE = "20250814"
MONTH_ENDS = (date(2025, 5, 31), date(2025, 6, 30), date(2025, 7, 31))
FIXED_NOW = datetime(2025, 9, 1, 1)


def feed_manifest(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return every file expected from each feed, and whether it arrived."""
    sandbox = Sandbox(spark, data_dir)
    sources = sandbox.source("feeds"), sandbox.source("quote_fetches")
    arrived_df, missing_df = download.publish_manifest(
        spark, *sources, first_day, last_day, sandbox.output("manifest")
    )
    return arrived_df.unionByName(missing_df)


def fetch_daily_files(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Download a date range by replaying recorded fetches, and return metadata for each response."""
    sandbox = Sandbox(spark, data_dir)
    transport = recorded_transport(
        filter_by_date_range(
            read_table(spark, data_dir, "quote_fetches"), first_day, last_day
        )
    )
    result = download.download_range(
        spark,
        sandbox.source("feeds"),
        transport,
        first_day,
        last_day,
        sandbox.output("fetches"),
    )
    return result.responses.selectExpr(
        *FEED_DAY_KEY,
        "url",
        "http_status",
        "status",
        "cast(length(content) AS bigint) AS byte_count",
        "sha2(content, 256) AS sha256",
    )


def extract_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines of all downloaded files into raw batches and return them."""
    sandbox = Sandbox(spark, data_dir)
    return transforms.extract_files(
        spark, sandbox.source("quote_fetches"), sandbox.output("raw")
    )


def transform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows from raw batches that contain no invalid dates or rates."""
    sandbox = Sandbox(spark, data_dir)
    return transforms.clean_strictly(
        spark, sandbox.source("raw_quotes"), sandbox.output("cleaned")
    ).cleaned


def transform_lenient(
    spark: SparkSession, data_dir: str, now: datetime = FIXED_NOW
) -> DataFrame:
    """Stage and return all raw rows, with invalid values set to null and a load timestamp added."""
    sandbox = Sandbox(spark, data_dir)
    return transforms.stage_leniently(
        spark, sandbox.source("raw_quotes"), sandbox.output("staging"), now=now
    )


def conform_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows cast to the target types, each with the constraint it violates, if any."""
    sandbox = Sandbox(spark, data_dir)
    valid_df, rejected_df = staged.check_staging(
        spark, sandbox.source("staged_quotes"), sandbox.output("checked")
    )
    return valid_df.unionByName(rejected_df)


def quotes_on_days(
    spark: SparkSession, data_dir: str, days: tuple[date, ...] = MONTH_ENDS
) -> DataFrame:
    """Return all stored quotes for the given days."""
    return on_days(read_table(spark, data_dir, "stored_quotes"), "dt_referencia", days)


def load_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetch with strict validation and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    direct.run_direct_load(
        spark,
        sandbox.source("quote_fetches"),
        target,
        sandbox.output("audit"),
        sandbox.output("batches"),
    )
    return QuoteTable(spark, target).rows()


def load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every fetch through the staging table with lenient validation and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    staged.run_staged_load(
        spark,
        sandbox.source("quote_fetches"),
        sandbox.output("staging"),
        target,
        sandbox.output("audit"),
        sandbox.output("batches"),
    )
    return QuoteTable(spark, target).rows()


def load_one_day(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Run the daily evening load for ``run_date`` and return the audit record for each feed."""
    sandbox = Sandbox(spark, data_dir)
    transport = recorded_transport(
        filter_by_date_range(
            read_table(spark, data_dir, "quote_fetches"), run_date, run_date
        )
    )
    target = sandbox.copy_quotes()
    audit = sandbox.output("audit")
    report = direct.run_daily_load(
        spark, sandbox.source("feeds"), transport, run_date, target, audit
    )
    return with_audit_messages(report.runs).select(
        "feed_id", "no_arquivo", "outcome", "loaded", "ds_observacao"
    )


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill a date range and report the deleted and loaded row counts per feed-day, and any missing files."""
    sandbox = Sandbox(spark, data_dir)
    sources = sandbox.source("feeds"), sandbox.source("quote_fetches")
    report = backfill.run_backfill(
        spark,
        *sources,
        first_day,
        last_day,
        sandbox.copy_quotes(),
        sandbox.output("audit"),
    )
    return with_audit_messages(report.runs).select(
        *FEED_DAY_KEY, "no_arquivo", "deleted", "loaded", "ds_observacao"
    )


def resume_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Load only the feed-days in a date range that the audit log does not show as loaded."""
    sandbox = Sandbox(spark, data_dir)
    sources = sandbox.source("feeds"), sandbox.source("quote_fetches")
    target = sandbox.copy_quotes()
    audit = sandbox.copy_audit()
    report = backfill.run_backfill(
        spark, *sources, first_day, last_day, target, audit, resume=True
    )
    return report.runs.selectExpr(
        *FEED_DAY_KEY,
        "previous_outcome",
        "fetch_id",
        "if(fetch_id IS NULL, NULL, loaded) AS loaded",
    )


def reload_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload feed-days whose stored rows differ from their latest file, and return deleted and loaded counts."""
    sandbox = Sandbox(spark, data_dir)
    report = backfill.reload_stale(
        spark,
        sandbox.source("quote_fetches"),
        sandbox.copy_quotes(),
        sandbox.output("audit"),
    )
    return report.runs.select(*FEED_DAY_KEY, "fetch_id", "deleted", "loaded")


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of each day's latest file, and return the rejected lines with their reasons."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source("quote_fetches")
    return quarantine.run_quarantined_load(
        spark, source, sandbox.copy_quotes(), sandbox.output("quarantine")
    )


def promote_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged batches that pass validation and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    staged.promote_staged_batches(spark, sandbox.source("staged_quotes"), target)
    return QuoteTable(spark, target).rows()


def delete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the feed-days covered by the staged batches and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    staged.delete_staged_days(spark, sandbox.source("staged_quotes"), target)
    return QuoteTable(spark, target).rows()


def replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each extracted feed-day with its latest batch and return the target table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.copy_quotes()
    merges.replace_with_newest_batches(
        spark, sandbox.source("raw_quotes"), target, sandbox.output("strays")
    )
    return QuoteTable(spark, target).rows()


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert extracted rows by feed, currency code and day, and return each with the number of rows it replaced."""
    sandbox = Sandbox(spark, data_dir)
    return merges.upsert_corrections(
        spark, sandbox.source("raw_quotes"), sandbox.copy_quotes()
    )


def append_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the download attempts and return the appended audit rows."""
    sandbox = Sandbox(spark, data_dir)
    return backfill.audit_fetches(
        spark,
        sandbox.source("quote_fetches"),
        sandbox.source("stored_quotes"),
        sandbox.copy_audit(),
    )


def migrate_stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored quotes into a date-partitioned table and return its control totals."""
    sandbox = Sandbox(spark, data_dir)
    return upkeep.migrate_history(
        spark,
        sandbox.source("stored_quotes"),
        sandbox.output("quotes"),
        sandbox.output("audit"),
    )


def dedupe_stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row retained for each feed, currency code and day, with the number of duplicates removed."""
    sandbox = Sandbox(spark, data_dir)
    result = upkeep.repair_repeats(
        spark,
        sandbox.source("stored_quotes"),
        sandbox.output("quotes"),
        sandbox.output("set_aside"),
    )
    return result.survivors
