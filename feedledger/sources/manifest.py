"""Manifest of the daily files expected from each feed."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.responses import HAS_FILE
from feedledger.functions.times import as_day, date_literal, file_name
from feedledger.schemas import FEED_DAY_KEY


class Availability(NamedTuple):
    arrived: DataFrame
    missing: DataFrame


def list_expected_files(
    feeds_df: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Return one row per feed and calendar day in the range, from the feed's start onward, with the file name and URL."""
    if as_day(start_date) > as_day(end_date):
        raise ValueError(f"the first day, {start_date}, is after the last, {end_date}")
    start_sql = date_literal(start_date)
    end_sql = date_literal(end_date)
    return (
        feeds_df.filter(f"start_date <= {end_sql}")
        .selectExpr(
            "feed_id",
            "base_url",
            f"explode(sequence(greatest(start_date, {start_sql}), {end_sql})) AS run_date",
        )
        .selectExpr(
            *FEED_DAY_KEY,
            "date_format(run_date, 'yyyy-MM-dd') AS date_iso",
            "date_format(run_date, 'yyyyMMdd') AS date_compact",
            f"{file_name('run_date')} AS no_arquivo",
            f"concat(base_url, {file_name('run_date')}) AS url",
        )
    )


def filter_by_date_range(
    fetches_df: DataFrame, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Filter fetches to an inclusive ``run_date`` range, using a predicate that is pushed down to the scan."""
    return fetches_df.filter(
        f"run_date BETWEEN {date_literal(start_date)} AND {date_literal(end_date)}"
    )


def build_arrival_manifest(
    feeds_df: DataFrame,
    fetches_df: DataFrame,
    start_date: date | str,
    end_date: date | str,
) -> DataFrame:
    """Return the expected files, with ``arrived`` true if any download succeeded, even if the file was empty."""
    arrivals_df = (
        filter_by_date_range(fetches_df, start_date, end_date)
        .filter(HAS_FILE)
        .selectExpr(*FEED_DAY_KEY, "true AS arrived")
    )
    return (
        list_expected_files(feeds_df, start_date, end_date)
        .join(arrivals_df.distinct(), FEED_DAY_KEY, "left")
        .withColumn("arrived", F.expr("coalesce(arrived, false)"))
    )


def split_available(manifest_df: DataFrame) -> Availability:
    """Split the manifest into loadable days and missing days, whose existing rows must not be modified."""
    return Availability(
        manifest_df.filter("arrived"), manifest_df.filter("NOT arrived")
    )
