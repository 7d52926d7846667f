"""Jobs that list the daily files for a date range and download them into the fetch log read by the loaders."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from feedledger.functions.responses import HAS_FILE
from feedledger.operators.cleaning import conform_to_schema
from feedledger.operators.ordered import with_row_number
from feedledger.schemas import FEED_DAY_KEY, FEEDS, QUOTE_FETCHES
from feedledger.sinks.locations import read_max_id, write_partitioned
from feedledger.sources.fetch import Transport, classify_fetch
from feedledger.sources.manifest import (
    Availability,
    build_arrival_manifest,
    filter_by_date_range,
    list_expected_files,
    split_available,
)
from feedledger.sources.tables import Source, read_source, scan_parquet

FETCH_LOG_SCHEMA = {**QUOTE_FETCHES, "url": "string", "status": "string"}


class DownloadResult(NamedTuple):
    responses: DataFrame
    transport_errors: DataFrame


def publish_manifest(
    spark: SparkSession,
    feeds: Source,
    fetches: Source,
    first_day: date | str,
    last_day: date | str,
    output: str,
) -> Availability:
    """Overwrite ``output`` with the manifest of expected files, partitioned by ``arrived``."""
    source_dfs = read_source(spark, feeds, FEEDS), read_source(
        spark, fetches, QUOTE_FETCHES
    )
    return split_available(
        write_partitioned(
            build_arrival_manifest(*source_dfs, first_day, last_day), output, "arrived"
        )
    )


def download_range(
    spark: SparkSession,
    feeds: Source,
    transport: Transport,
    first_day: date | str,
    last_day: date | str,
    fetch_log: str,
    only_missing: bool = False,
) -> DownloadResult:
    """Request each expected file once, and append the classified responses to the fetch log with new IDs.

    Response bodies are stored in Parquet instead of individual files to avoid millions of small files.
    With ``only_missing``, files already in the log are skipped.
    """
    requests_df = list_expected_files(
        read_source(spark, feeds, FEEDS), first_day, last_day
    ).select(*FEED_DAY_KEY, "url")
    max_fetch_id = read_max_id(spark, fetch_log, "fetch_id")
    if only_missing and max_fetch_id:
        previous_fetches_df = filter_by_date_range(
            scan_parquet(spark, fetch_log, FETCH_LOG_SCHEMA), first_day, last_day
        )
        requests_df = requests_df.join(
            previous_fetches_df.filter(HAS_FILE).select(FEED_DAY_KEY).distinct(),
            FEED_DAY_KEY,
            "left_anti",
        )

    responses_df = classify_fetch(
        transport(
            with_row_number(
                requests_df, ["run_date", "feed_id"], "fetch_id", max_fetch_id + 1
            )
        )
    )
    conform_to_schema(responses_df, FETCH_LOG_SCHEMA).write.mode("append").parquet(
        fetch_log
    )
    new_fetches_df = scan_parquet(spark, fetch_log, FETCH_LOG_SCHEMA).filter(
        f"fetch_id > {max_fetch_id}"
    )
    return DownloadResult(
        new_fetches_df,
        new_fetches_df.filter("status = 'transport_error'").select(
            *FEED_DAY_KEY, "url", "error_text"
        ),
    )
