"""Resumable backfills of a date range across all feeds.

Only the loadable lines of each feed-day's latest file are stored. Days are therefore independent:
they can be processed in any order, and reruns leave the stored quotes unchanged.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.times import timestamp_literal, date_literal, file_name
from feedledger.monitoring.runs import get_latest_runs
from feedledger.operators.counts import row_count
from feedledger.operators.quotes import filter_loadable_quotes, with_arrival_load_time
from feedledger.plans.runs import (
    IS_LOAD,
    LoadReport,
    judge_runs,
    lines_by_day,
    store_runs,
    with_deleted,
)
from feedledger.quality.files import compare_with_target
from feedledger.schemas import (
    FEED_DAY_KEY,
    FEEDS,
    FETCH_ORDER,
    QUOTE_FETCHES,
    STORED_QUOTES,
)
from feedledger.session import materialize
from feedledger.sinks.audit import AuditTable
from feedledger.sinks.locations import spool
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.files import (
    filter_downloaded_files,
    get_latest_files,
    read_lines,
)
from feedledger.sources.manifest import filter_by_date_range, list_expected_files
from feedledger.sources.tables import Source, read_source


def run_backfill(
    spark: SparkSession,
    feeds: Source,
    fetches: Source,
    first_day: date | str,
    last_day: date | str,
    target: str,
    audit: str,
    resume: bool = False,
    now: datetime | None = None,
) -> LoadReport:
    """Overwrite each expected feed-day that has a file, leave the rest unchanged, and audit them all.

    With ``resume``, feed-days whose latest audited run loaded successfully are skipped, and the report
    includes ``previous_outcome`` for the others. Days are audited only after their rows are written, so a
    job interrupted at any point can safely be rerun.
    """
    feed_days_df = list_expected_files(
        read_source(spark, feeds, FEEDS), first_day, last_day
    ).select(FEED_DAY_KEY)
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    if resume:
        first_file, last_file = (
            file_name(date_literal(day)) for day in (first_day, last_day)
        )
        feed_days_df = _find_pending_feed_days(
            feed_days_df,
            get_latest_runs(
                audit_table.rows().filter(
                    f"no_arquivo BETWEEN {first_file} AND {last_file}"
                )
            ),
        )
    fetches_df = filter_by_date_range(
        read_source(spark, fetches, QUOTE_FETCHES), first_day, last_day
    )
    return _reload_feed_days(feed_days_df, fetches_df, quote_table, audit_table, now)


def reload_stale(
    spark: SparkSession,
    fetches: Source,
    target: str,
    audit: str,
    now: datetime | None = None,
) -> LoadReport:
    """Overwrite and audit only the feed-days whose stored rows differ from their latest file."""
    fetches_df = read_source(spark, fetches, QUOTE_FETCHES)
    quote_table = QuoteTable(spark, target).open()
    audit_table = AuditTable(spark, audit).open()
    stale_df = (
        compare_with_target(fetches_df, quote_table.around_days(fetches_df))
        .filter("needs_reload")
        .select(FEED_DAY_KEY)
    )
    return _reload_feed_days(stale_df, fetches_df, quote_table, audit_table, now)


def audit_fetches(
    spark: SparkSession, fetches: Source, stored: Source, audit: str
) -> DataFrame:
    """Audit every download attempt as if the files had been loaded in sequence, and return the new audit rows.

    A backfill loads and audits only the latest file of each day. This records the full history instead,
    using ``stored`` as the state of the target before the first attempt.
    """
    fetches_df = read_source(spark, fetches, QUOTE_FETCHES)
    added_counts_df = materialize(
        lines_by_day(
            filter_loadable_quotes(read_lines(filter_downloaded_files(fetches_df)))
        )
    )
    # Loadable lines are all dated on their run date, so there is at most one count per file.
    file_results_df = added_counts_df.selectExpr(
        "fetch_id", "added AS loaded", "cast(NULL AS string) AS error"
    )
    runs_df = with_deleted(
        judge_runs(fetches_df, file_results_df, ["fetch_id"]),
        added_counts_df,
        read_source(spark, stored, STORED_QUOTES),
    )
    runs_df = materialize(runs_df.withColumn("dt_execucao", F.col("fetched_at")))
    return AuditTable(spark, audit).open().append(runs_df, FETCH_ORDER)


def _reload_feed_days(
    feed_days_df: DataFrame,
    fetches_df: DataFrame,
    quote_table: QuoteTable,
    audit_table: AuditTable,
    now: datetime | None,
) -> LoadReport:
    daily_files_df = spool(
        feed_days_df.join(get_latest_files(fetches_df), FEED_DAY_KEY, "left")
    )
    lines_df = read_lines(
        daily_files_df.select(*FEED_DAY_KEY, "fetched_at", "content")
    ).drop("line_no", "line_text")
    quotes_df = spool(
        with_arrival_load_time(filter_loadable_quotes(lines_df), "fetched_at")
    )

    runs_df = daily_files_df.selectExpr(
        "* EXCEPT (content, fetched_at)",
        "if(fetch_id IS NULL, 'missing', 'loaded') AS outcome",
        "cast(NULL AS string) AS error",
    )
    runs_df = quote_table.count_days(
        row_count(quotes_df, FEED_DAY_KEY, expected=runs_df, name="loaded"), "deleted"
    )
    runs_df = materialize(
        runs_df.withColumn("deleted", F.expr(f"if({IS_LOAD}, deleted, 0)"))
    )
    return store_runs(
        runs_df,
        quotes_df,
        quote_table,
        audit_table,
        ["run_date", "feed_id"],
        clock=timestamp_literal(now),
    )


def _find_pending_feed_days(
    feed_days_df: DataFrame, latest_runs_df: DataFrame
) -> DataFrame:
    return (
        feed_days_df.join(
            latest_runs_df.select(*FEED_DAY_KEY, "outcome"), FEED_DAY_KEY, "left"
        )
        .selectExpr(*FEED_DAY_KEY, "coalesce(outcome, 'none') AS previous_outcome")
        .filter("previous_outcome != 'loaded'")
    )
