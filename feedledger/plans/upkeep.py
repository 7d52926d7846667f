"""Maintenance jobs for the target table: history migration, file compaction and deduplication."""

import math
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE, as_day
from feedledger.operators.groups import get_max_row_per_group
from feedledger.schemas import SERIES_KEY, SERIES_DAY_KEY, STORED_QUOTES, TIE_BREAKERS
from feedledger.session import materialize
from feedledger.sinks.audit import AUDIT_ID, AuditTable
from feedledger.sinks.locations import Folder, write_parquet
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.tables import Source, read_source

# About 100 MB of Parquet: the most that a correction should have to rewrite.
BUCKET_ROWS = 5_000_000

DEDUPE_ORDER = ["dt_execucao_dag", "dt_referencia", *TIE_BREAKERS]


class MigrationMismatchError(RuntimeError):
    """Raised when the control totals of the migrated table differ from those of the source."""


class RepairResult(NamedTuple):
    survivors: DataFrame
    set_aside: DataFrame


def compute_control_totals(quotes: DataFrame) -> DataFrame:
    """Compute counts and exact sums per day. Undated rows are grouped under a null ``quote_date``."""
    return quotes.groupBy(F.expr(f"{QUOTE_DATE} AS quote_date")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT feed_id) AS feed_count"),
        F.expr("count_if(dt_execucao_dag IS NULL) AS unstamped_rows"),
        F.expr("sum(tx_compra) AS sum_tx_compra"),
        F.expr("sum(tx_venda) AS sum_tx_venda"),
    )


def migrate_history(
    spark: SparkSession, source: Source, target: str, audit: str, feed_buckets: int = 0
) -> DataFrame:
    """Copy historical quotes into a new target and return the target's control totals.

    Each day is split into ``feed_buckets`` buckets, by default enough to give the largest day about five
    million rows per bucket. The source's days are overwritten in the target, so the job is idempotent.
    Raises ``MigrationMismatchError`` if the totals of any of those days differ from the source's.
    """
    history = read_source(spark, source, STORED_QUOTES)
    expected_totals = materialize(compute_control_totals(history))
    max_daily_rows = expected_totals.selectExpr("coalesce(max(row_count), 1)").first()[
        0
    ]
    quote_table = QuoteTable(
        spark, target, feed_buckets or math.ceil(max_daily_rows / BUCKET_ROWS)
    ).open()
    AuditTable(spark, audit).open()
    quote_table.overwrite_partitions(history)

    actual_totals = materialize(compute_control_totals(quote_table.rows()))
    if mismatch_count := expected_totals.subtract(actual_totals).count():
        raise MigrationMismatchError(
            f"the control totals of {mismatch_count} days differ in {target}"
        )
    return actual_totals


def compact_days(
    spark: SparkSession, target: str, first_day: date | str, last_day: date | str
) -> None:
    """Compact the small files left by appends in an inclusive date range, without changing any rows."""
    start, end = as_day(first_day), as_day(last_day)
    QuoteTable(spark, target).compact(
        start + timedelta(offset) for offset in range((end - start).days + 1)
    )


def compact_audit(spark: SparkSession, audit: str, compacted: str) -> None:
    """Compact an audit log into a new one made of a few sorted files, preserving its ids.

    Let the streams that write to it catch up and stop first, then point the jobs at the new log.
    """
    if Folder(spark, compacted).exists():
        raise ValueError(f"{compacted} exists already")
    entries = (
        AuditTable(spark, audit)
        .rows()
        .repartitionByRange(AUDIT_ID)
        .sortWithinPartitions(AUDIT_ID)
    )
    AuditTable(spark, compacted).import_history(entries)


def repair_repeats(
    spark: SparkSession, source: Source, repaired: str, set_aside: str
) -> RepairResult:
    """Write a deduplicated target that keeps the most recently loaded row per feed, code and day.

    ``survivors`` holds the retained rows, each with its count of ``removed`` duplicates. Duplicates and
    undated rows are written to ``set_aside``, so every source row ends up in exactly one output.
    """
    quotes = read_source(spark, source, STORED_QUOTES).withColumn(
        "quote_date", F.expr(QUOTE_DATE)
    )
    dated = quotes.filter("quote_date IS NOT NULL")
    value_columns = [name for name in STORED_QUOTES if name not in SERIES_KEY]
    deduplicated = get_max_row_per_group(
        dated, SERIES_DAY_KEY, DEDUPE_ORDER, F.expr("count(*) - 1 AS removed")
    )
    deduplicated = materialize(
        deduplicated.select(*SERIES_DAY_KEY, *value_columns, "removed")
    )

    # Exact duplicates cannot be distinguished by value, so assign ids to the rows that share a key.
    candidates = dated.join(
        deduplicated.filter("removed > 0").select(SERIES_DAY_KEY),
        SERIES_DAY_KEY,
        "left_semi",
    )
    candidates = materialize(
        candidates.withColumn("row_id", F.monotonically_increasing_id())
    )
    retained_ids = get_max_row_per_group(
        candidates, SERIES_DAY_KEY, DEDUPE_ORDER
    ).select("row_id")
    duplicates = candidates.join(retained_ids, "row_id", "left_anti").selectExpr(
        *STORED_QUOTES, "'removed' AS reason"
    )
    undated = quotes.filter("dt_referencia IS NULL").selectExpr(
        *STORED_QUOTES, "'undated' AS reason"
    )

    quarantined = write_parquet(duplicates.unionByName(undated), set_aside)
    QuoteTable(spark, repaired).open().overwrite_partitions(deduplicated)
    return RepairResult(deduplicated, quarantined)
