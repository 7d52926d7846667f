"""Strict loader: an invalid value fails its file, incomplete lines are dropped, and the rest overwrite the day."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.responses import HAS_FILE
from feedledger.functions.times import as_day, timestamp_literal
from feedledger.operators.quotes import STRICT_RULES, parse_quotes, with_defect
from feedledger.plans.runs import LoadReport, judge_runs, store_runs, surviving_lines
from feedledger.schemas import FEEDS, FETCH_ORDER, QUOTE_FETCHES
from feedledger.session import materialize, new_scratch_path
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.locations import write_parquet
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.fetch import Transport, fetch
from feedledger.sources.files import read_lines
from feedledger.sources.landing import read_landed_fetches
from feedledger.sources.manifest import list_expected_files
from feedledger.sources.tables import Source, read_source


def run_direct_load(
    spark: SparkSession,
    source: Source,
    target: str,
    audit: str,
    batches: str | None = None,
) -> LoadReport:
    """Load each fetch as a separate run with strict validation, in fetch order.

    A run that fails or has no file leaves the target unchanged and does not block other runs. Lines dated
    on another day are appended as is. The raw and cleaned lines are written as Parquet under ``batches``.
    """
    fetches_df = read_source(spark, source, QUOTE_FETCHES)
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    runs_df, lines_df = _validate_runs_strict(fetches_df, ["fetch_id"], batches)
    return store_runs(
        runs_df,
        surviving_lines(lines_df, runs_df),
        quote_table,
        audit_table,
        FETCH_ORDER,
        clock="fetched_at",
    )


def run_folder_load(
    spark: SparkSession,
    folder: str,
    target: str,
    audit: str,
    batches: str | None = None,
) -> LoadReport:
    """Load the daily files of a folder, such as ``feed_id=7/20250814.csv``, under the strict rules.

    Files are applied in the order of their days, unless their paths say when they were fetched. Each is audited.
    """
    return run_direct_load(
        spark, read_landed_fetches(spark, folder), target, audit, batches
    )


def run_daily_load(
    spark: SparkSession,
    feeds: Source,
    transport: Transport,
    run_date: date | str,
    target: str,
    audit: str,
    batches: str | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Download the file for ``run_date`` from every feed that has started, and load it with strict validation."""
    day = as_day(run_date)
    requests_df = list_expected_files(
        read_source(spark, feeds, FEEDS), day, day
    ).select("feed_id", "run_date", "url")
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    runs_df, lines_df = _validate_runs_strict(
        fetch(requests_df, transport), ["feed_id"], batches
    )
    return store_runs(
        runs_df,
        lines_df,
        quote_table,
        audit_table,
        ["feed_id"],
        clock=timestamp_literal(now),
    )


def _validate_runs_strict(
    responses_df: DataFrame, run_key: Sequence[str], batches: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the runs with their outcomes, and the cleaned lines of the runs that passed validation."""
    batches = batches or new_scratch_path(responses_df.sparkSession, "batches")
    metadata_cols = dict.fromkeys([*run_key, "feed_id", "run_date", "fetched_at"])
    files_df = responses_df.filter(HAS_FILE).select(*metadata_cols, "content")
    raw_df = write_parquet(read_lines(files_df).drop("line_text"), f"{batches}/raw")

    lines_df = with_defect(parse_quotes(raw_df), STRICT_RULES)
    error_message_expr = (
        "concat_ws(' ', replace(defect, '_', ' '), 'in line', line_no, quote(bad_text))"
    )
    file_results_df = lines_df.groupBy(*run_key).agg(
        F.expr("count_if(defect IS NULL) AS loaded"),
        F.expr(
            f"min_by({error_message_expr}, line_no) FILTER (WHERE defect != 'incomplete') AS error"
        ),
    )
    runs_df = materialize(judge_runs(responses_df, file_results_df, run_key))

    failed_runs_df = runs_df.filter("outcome = 'failed'").select(*run_key)
    cleaned_df = (
        lines_df.filter("defect IS NULL")
        .join(failed_runs_df, list(run_key), "left_anti")
        .select(raw_df.columns)
    )
    return runs_df, write_parquet(cleaned_df, f"{batches}/cleaned")
