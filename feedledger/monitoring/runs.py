"""Reports on load runs parsed from the free-text audit log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.messages import (
    FAILED_PREFIX,
    parse_deleted_count,
    normalize_error,
    parse_loaded_count,
    parse_outcome,
)
from feedledger.functions.times import QUOTE_DATE, parse_file_date, seconds_between
from feedledger.operators.counts import row_count
from feedledger.operators.groups import get_max_row_per_group
from feedledger.operators.ordered import with_preceding_aggregate
from feedledger.schemas import FEED_DAY_KEY
from feedledger.sinks.audit import AUDIT_ID


def parse_runs(audit_log: DataFrame) -> DataFrame:
    """Parse audit rows into runs, with ``run_date``, ``outcome`` and the reported row counts.

    Rows whose file name or message does not match the expected format are treated as notes and dropped.
    """
    # Use a generator so that predicate pushdown on these columns does not evaluate the regexes twice.
    parse_expr = f"stack(1, {parse_file_date('no_arquivo')}, {parse_outcome('ds_observacao')}) AS (run_date, outcome)"
    return (
        audit_log.selectExpr("*", parse_expr)
        .filter("run_date IS NOT NULL AND outcome IS NOT NULL")
        .selectExpr(
            *FEED_DAY_KEY,
            AUDIT_ID,
            "dt_execucao",
            "outcome",
            f"if(outcome = 'loaded', {parse_deleted_count('ds_observacao')}, NULL) AS deleted",
            f"if(outcome = 'loaded', {parse_loaded_count('ds_observacao')}, NULL) AS loaded",
        )
    )


def get_latest_runs(audit_log: DataFrame) -> DataFrame:
    """Return each feed-day's latest run by audit id, with the feed-day's total ``attempts`` and ``failures``."""
    count_aggs = F.expr("count(*) AS attempts"), F.expr(
        "count_if(outcome = 'failed') AS failures"
    )
    return get_max_row_per_group(
        parse_runs(audit_log), FEED_DAY_KEY, [AUDIT_ID], *count_aggs
    ).select(
        *FEED_DAY_KEY,
        "attempts",
        "failures",
        AUDIT_ID,
        "dt_execucao",
        "outcome",
        "deleted",
        "loaded",
    )


def find_audit_discrepancies(audit_log: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find the feed-days whose stored row count differs from the count reported by their latest load.

    ``finding`` is ``unaudited`` if no load was logged, ``lost`` if no rows are stored, or ``count_differs``.
    """
    audited_counts = (
        parse_runs(audit_log)
        .filter("outcome = 'loaded'")
        .groupBy(FEED_DAY_KEY)
        .agg(F.expr(f"max_by(loaded, {AUDIT_ID}) AS audited_rows"))
    )
    dated_quotes = quotes.filter("dt_referencia IS NOT NULL").selectExpr(
        "feed_id", f"{QUOTE_DATE} AS run_date"
    )
    finding = """CASE WHEN audited_rows IS NULL THEN 'unaudited'
                      WHEN stored_rows = 0 THEN 'lost' ELSE 'count_differs' END"""
    return (
        audited_counts.join(row_count(dated_quotes, FEED_DAY_KEY), FEED_DAY_KEY, "full")
        .selectExpr(*FEED_DAY_KEY, "audited_rows", "coalesce(qtd, 0) AS stored_rows")
        .filter("audited_rows IS DISTINCT FROM stored_rows")
        .withColumn("finding", F.expr(finding))
    )


def summarize_outcomes(audit_log: DataFrame) -> DataFrame:
    """Count runs by outcome and sum the rows loaded: per month and feed, per month, and overall."""
    measures = {
        "runs": "count(*)",
        **{
            f"{outcome}_runs": f"count_if(outcome = '{outcome}')"
            for outcome in ("loaded", "failed", "missing")
        },
        "rows_loaded": "coalesce(sum(loaded), 0)",
    }
    per_feed = (
        parse_runs(audit_log)
        .groupBy(F.expr("trunc(run_date, 'month') AS month_start"), "feed_id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in measures.items()))
    )
    # rollup() returns no grand total for a log without runs, so expand the levels manually and union a row of zeros.
    rollup_levels = "stack(3, 'feed', month_start, feed_id, 'month', month_start, NULL, 'all', NULL, NULL)"
    zero_totals = audit_log.sparkSession.sql(
        f"SELECT 'all' AS total_level, {', '.join(f'0L AS {name}' for name in measures)}"
    )
    return (
        per_feed.selectExpr(
            f"{rollup_levels} AS (total_level, month_start, feed_id)", *measures
        )
        .unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("total_level", "month_start", "feed_id")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
    )


def summarize_failure_causes(audit_log: DataFrame) -> DataFrame:
    """Group failures by normalized error message, with run and feed counts and the first and last occurrence."""
    return (
        audit_log.filter(f"startswith(ds_observacao, '{FAILED_PREFIX}')")
        .groupBy(F.expr(f"{normalize_error('ds_observacao')} AS signature"))
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("count(DISTINCT feed_id) AS feed_count"),
            F.expr("min(dt_execucao) AS first_seen"),
            F.expr("max(dt_execucao) AS last_seen"),
        )
    )


def find_recoveries(audit_log: DataFrame) -> DataFrame:
    """Return each failed run with its feed-day's next successful load, if any, and the recovery time in seconds."""
    runs = (
        parse_runs(audit_log).filter("outcome != 'missing'").drop("deleted", "loaded")
    )
    successful_load = f"if(outcome = 'loaded', struct({AUDIT_ID}, dt_execucao), NULL)"
    return (
        with_preceding_aggregate(
            runs, FEED_DAY_KEY, [F.desc(AUDIT_ID)], F.min, successful_load, "repair"
        )
        .filter("outcome = 'failed'")
        .selectExpr(
            AUDIT_ID,
            *FEED_DAY_KEY,
            f"repair.{AUDIT_ID} AS recovered_by",
            f"{seconds_between('dt_execucao', 'repair.dt_execucao')} AS recovery_seconds",
        )
    )
