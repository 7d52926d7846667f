"""Loader that writes each file's valid lines to the target and quarantines rejected lines for repair."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.operators.quotes import (
    with_arrival_load_time,
    parse_quotes,
    with_defect,
)
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, FILE_FIELDS, QUOTE_FETCHES
from feedledger.sinks.locations import spool
from feedledger.sinks.partitioned import TableLayout, PartitionColumn, PartitionedTable
from feedledger.sinks.quotes import QuoteTable
from feedledger.sources.files import get_latest_files, read_lines
from feedledger.sources.tables import Source, read_source

REJECTED_LINES_SCHEMA = {
    "fetch_id": "bigint",
    "line_no": "int",
    "feed_id": "bigint",
    "run_date": "date",
    "reason": "string",
    "line_text": "string",
}
QUARANTINE_LAYOUT = TableLayout(
    REJECTED_LINES_SCHEMA,
    [PartitionColumn("run_month", "date", "trunc(run_date, 'month')")],
    sorted_by=["run_date", "feed_id"],
)


def run_quarantined_load(
    spark: SparkSession, source: Source, target: str, quarantine: str
) -> DataFrame:
    """Split each feed-day's latest file between the target and quarantine tables, and return all quarantined rows.

    The feed-day is overwritten in both tables, so a corrected file also clears that day's quarantined rows.
    """
    files_df = spool(get_latest_files(read_source(spark, source, QUOTE_FETCHES)))
    lines_df = spool(
        with_defect(parse_quotes(read_lines(files_df))).selectExpr(
            *FEED_DAY_KEY,
            *FETCH_ORDER,
            *FILE_FIELDS,
            "line_no",
            "defect AS reason",
            "if(defect IS NULL, NULL, line_text) AS line_text",
        )
    )
    feed_days_df = files_df.select(FEED_DAY_KEY)
    quarantine_table = PartitionedTable(spark, quarantine, QUARANTINE_LAYOUT).open()
    quarantine_table.replace(feed_days_df, lines_df.filter("reason IS NOT NULL"))
    QuoteTable(spark, target).open().replace_days(
        feed_days_df,
        with_arrival_load_time(lines_df.filter("reason IS NULL"), "fetched_at"),
    )
    return quarantine_table.rows()
