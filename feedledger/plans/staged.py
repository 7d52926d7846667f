"""The lenient loader, which loads through a staging table, and its final steps as standalone jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators.cleaning import sql_transform
from feedledger.operators.conform import (
    batch_verdicts,
    conform,
    tallied_verdicts,
    violation_tallies,
)
from feedledger.operators.quotes import with_arrival_load_time
from feedledger.plans.runs import (
    IS_LOAD,
    LoadReport,
    judge_runs,
    lines_by_day,
    store_runs,
    surviving_lines,
    with_deleted,
)
from feedledger.plans.transforms import lenient_projection
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, QUOTE_FETCHES, STAGED_QUOTES
from feedledger.session import materialize, new_scratch_path
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.locations import write_parquet, write_partitioned
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.files import scan_fetched
from feedledger.sources.tables import Source, read_source


class SchemaCheckResult(NamedTuple):
    conforming: DataFrame
    refused: DataFrame


def run_staged_load(
    spark: SparkSession,
    source: Source,
    staging: str,
    target: str,
    audit: str,
    batches: str | None = None,
) -> LoadReport:
    """Load each fetch as one lenient run, in fetch order.

    Invalid values become null and incomplete lines are kept. A file fails only if one of its lines
    violates a target constraint. Validation runs before any delete, so a failed file leaves its day
    unchanged. The raw and typed lines are saved as Parquet under ``batches``.
    """
    fetches = read_source(spark, source, QUOTE_FETCHES)
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    batches = batches or new_scratch_path(spark, "batches")

    raw = write_parquet(scan_fetched(fetches, also=["fetched_at"]), f"{batches}/raw")
    typed = sql_transform(
        with_arrival_load_time(raw, "fetched_at"),
        lenient_projection([*FEED_DAY_KEY, *FETCH_ORDER]),
    )
    staged = conform(write_parquet(write_parquet(typed, f"{batches}/typed"), staging))

    # A single scan of the staging table yields both the validation results and each run's delete counts.
    daily_counts = materialize(lines_by_day(staged, *violation_tallies()))
    validation_results = tallied_verdicts(
        daily_counts, ["fetch_id"], "added"
    ).withColumnRenamed("staged_rows", "loaded")
    runs = materialize(judge_runs(fetches, validation_results, ["fetch_id"]))
    failed_fetch_ids = runs.filter("outcome = 'failed'").select("fetch_id")
    valid_lines, added_counts = (
        df.join(failed_fetch_ids, "fetch_id", "left_anti")
        for df in (staged, daily_counts)
    )
    runs = materialize(
        with_deleted(runs, added_counts, quote_table.around_days(runs.filter(IS_LOAD)))
    )
    return store_runs(
        runs,
        surviving_lines(valid_lines, runs),
        quote_table,
        audit_table,
        FETCH_ORDER,
        clock="fetched_at",
    )


def check_staging(
    spark: SparkSession, staging: Source, output: str, strict: bool = False
) -> SchemaCheckResult:
    """Cast staged rows to the target schema and write valid and rejected rows to separate partitions.

    With ``strict``, any violation raises ``ConstraintViolation`` and nothing is written.
    """
    validated = conform(read_source(spark, staging, STAGED_QUOTES), strict)
    written = write_partitioned(
        validated.selectExpr("*", "violation IS NOT NULL AS refused"), output, "refused"
    )
    return SchemaCheckResult(
        written.filter("NOT refused").drop("refused"),
        written.filter("refused").drop("refused"),
    )


def delete_staged_days(spark: SparkSession, staging: Source, target: str) -> DataFrame:
    """Delete the staged feed-days from the target and return each with its ``deleted`` row count."""
    quote_table = QuoteTable(spark, target).open()
    feed_days = (
        read_source(spark, staging, STAGED_QUOTES).select(FEED_DAY_KEY).distinct()
    )
    delete_counts = materialize(quote_table.count_days(feed_days, "deleted"))
    quote_table.replace_days(delete_counts.filter("deleted > 0"))
    return delete_counts


def promote_staged_batches(
    spark: SparkSession, staging: Source, target: str
) -> DataFrame:
    """Append the fully valid staged batches to the target and return the rejected ones with their ``error``."""
    staged = conform(read_source(spark, staging, STAGED_QUOTES))
    rejected_batches = materialize(batch_verdicts(staged).filter("error IS NOT NULL"))
    QuoteTable(spark, target).open().append(
        staged.join(rejected_batches, FEED_DAY_KEY, "left_anti")
    )
    return rejected_batches
