"""Reports on each feed's outages and file arrival delays."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.responses import HAS_FILE
from feedledger.functions.times import DUE_HOUR, at_hour, seconds_between
from feedledger.operators.groups import skew_aware_join
from feedledger.schemas import FEED_DAY_KEY
from feedledger.sources.manifest import build_arrival_manifest

LATE_AFTER_SECONDS = 3600


def find_outages(
    feeds: DataFrame, fetches: DataFrame, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Find each feed's streaks of consecutive weekdays (Monday to Friday) for which no file ever arrived.

    Weekends neither count towards nor end an outage. ``still_open`` marks one that reaches the end of the range.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("run_date")
    return (
        build_arrival_manifest(feeds, fetches, first_day, last_day)
        .filter("weekday(run_date) < 5")
        .withColumns(
            {
                "arrivals_so_far": F.count_if("arrived").over(feed_window),
                "next_day": F.lead("run_date").over(feed_window),
            }
        )
        .filter("NOT arrived")
        .groupBy("feed_id", "arrivals_so_far")
        .agg(
            F.expr("min(run_date) AS first_day"),
            F.expr("max(run_date) AS last_day"),
            F.expr("count(*) AS missing_days"),
            F.expr("bool_or(next_day IS NULL) AS still_open"),
        )
        .drop("arrivals_so_far")
    )


def summarize_arrival_delays(
    fetches: DataFrame,
    due_hour: int = DUE_HOUR,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """Summarize, per feed, the seconds from each file's due time to its first arrival, and the failed attempts before it."""
    fetch_order = "struct(fetched_at, fetch_id)"
    first_arrivals = (
        fetches.filter(HAS_FILE)
        .groupBy(FEED_DAY_KEY)
        .agg(F.expr(f"min({fetch_order}) AS arrival"))
    )
    delay_seconds = seconds_between(at_hour("run_date", due_hour), "arrival.fetched_at")
    daily_delays = (
        skew_aware_join(fetches, first_arrivals, FEED_DAY_KEY)
        .groupBy(FEED_DAY_KEY)
        .agg(
            F.expr(
                f"max(greatest({delay_seconds}, 0)) FILTER (WHERE arrival IS NOT NULL) AS delay"
            ),
            F.expr(f"count_if({fetch_order} < arrival) AS failed_attempts"),
        )
    )
    # Each feed now has one row per calendar day, so its exact median fits in one task.
    return daily_delays.groupBy("feed_id").agg(
        F.expr("count(*) AS tried_days"),
        F.expr("count(delay) AS arrived_days"),
        F.expr(f"count_if(delay > {late_after_seconds}) AS late_days"),
        F.expr("sum(failed_attempts) AS failed_attempts"),
        F.expr("median(delay) AS median_delay"),
        F.expr("max(delay) AS max_delay"),
    )
