"""Endpoint availability: consecutive invalid responses, missed hourly polls and polling coverage."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import timestamp_literal, hour_start, seconds_between
from feedledger.operators.counts import MIN_ROWS
from feedledger.operators.ordered import with_preceding_aggregate
from feedledger.schemas import POLL_ORDER
from feedledger.snapshots.validator import IS_VALID, with_verdicts

DUE_MINUTE = 30


def find_incidents(snapshots_df: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Return one row per run of consecutive invalid snapshots for an endpoint, with its recovery time.

    Invalid snapshots are grouped by the next valid snapshot, which is null for an ongoing incident.
    """
    sort_key_sql = f"struct({', '.join(POLL_ORDER)})"
    latest_first = [F.desc(name) for name in POLL_ORDER]
    verdicts_df = with_verdicts(snapshots_df, min_rows)
    return (
        with_preceding_aggregate(
            verdicts_df,
            ["endpoint_id"],
            latest_first,
            F.min,
            f"if({IS_VALID}, {sort_key_sql}, NULL)",
            "recovery",
        )
        .filter(f"NOT {IS_VALID}")
        .groupBy("endpoint_id", "recovery")
        .agg(
            F.expr(f"min({sort_key_sql}) AS onset"),
            F.expr("max(fetched_at) AS last_invalid_at"),
            F.expr("count(*) AS snapshots"),
        )
        .selectExpr(
            "endpoint_id",
            "onset.snapshot_id AS first_snapshot_id",
            "onset.fetched_at AS started_at",
            "last_invalid_at",
            "snapshots",
            "recovery.fetched_at AS recovered_at",
        )
    )


def find_polling_gaps(
    snapshots_df: DataFrame, due_minute: int = DUE_MINUTE
) -> DataFrame:
    """Return the ranges of missed hourly slots between each endpoint's first and last poll."""
    offset_sql = f"INTERVAL {due_minute} MINUTES"
    polled_slots_df = snapshots_df.selectExpr(
        "endpoint_id",
        f"{hour_start(f'fetched_at - {offset_sql}')} + {offset_sql} AS slot",
    ).distinct()
    return (
        polled_slots_df.withColumn(
            "next_slot",
            F.lead("slot").over(Window.partitionBy("endpoint_id").orderBy("slot")),
        )
        .selectExpr(
            "endpoint_id",
            "slot + INTERVAL 1 HOUR AS first_slot",
            "next_slot - INTERVAL 1 HOUR AS last_slot",
            f"{seconds_between('slot', 'next_slot')} div 3600 - 1 AS missed_slots",
        )
        .filter("missed_slots > 0")
    )


def compute_endpoint_coverage(
    endpoints_df: DataFrame,
    snapshots_df: DataFrame,
    since: datetime,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Return the ``state``, last poll and last valid poll of every endpoint that is listed or has snapshots.

    Gaps and incidents are derived from existing polls, so they miss endpoints that are ``never_polled``
    or ``overdue`` (no poll at or after ``since``). An endpoint polled in that period is ``healthy`` if
    any of those polls is valid, and ``failing`` otherwise. An endpoint no longer listed is ``retired``.
    """
    poll_stats_df = (
        with_verdicts(snapshots_df, min_rows)
        .groupBy("endpoint_id")
        .agg(
            F.expr("count(*) AS polls"),
            F.expr("max(fetched_at) AS last_polled_at"),
            F.expr(f"max(fetched_at) FILTER (WHERE {IS_VALID}) AS last_valid_at"),
        )
    )
    state_sql = f"""CASE WHEN url IS NULL THEN 'retired'
                     WHEN last_polled_at IS NULL THEN 'never_polled'
                     WHEN last_polled_at < {timestamp_literal(since)} THEN 'overdue'
                     WHEN last_valid_at >= {timestamp_literal(since)} THEN 'healthy' ELSE 'failing' END"""
    return (
        endpoints_df.join(poll_stats_df, "endpoint_id", "full")
        .fillna({"polls": 0})
        .withColumn("state", F.expr(state_sql))
    )
