"""Freshness metrics for each response's daily records, to catch stale data that a row count would miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.snapshots.validator import POLL_COLUMNS, select_bodies
from feedledger.sources.json_records import scan_json_arrays

_REPORT_DATE_SQL = r"try_cast(regexp_substr(fields['report_date'], r'\A(?!0000)\d{4}-\d\d-\d\d') AS date)"


def compute_freshness(snapshots_df: DataFrame) -> DataFrame:
    """Compute the date range, missing days and age at poll time of each snapshot whose body is a JSON array.

    A record's date is the first ten characters of its ``report_date``, if they form a valid
    ``yyyy-MM-dd`` date. All other elements count as ``undated_elements``. If no record has a date,
    the remaining metrics are null.
    """
    day_diffs_sql = "transform(days, (day, place) -> coalesce(datediff(day, get(days, place - 1)), 1))"
    return (
        scan_json_arrays(select_bodies(snapshots_df))
        .selectExpr(*POLL_COLUMNS, "elements", f"{_REPORT_DATE_SQL} AS day")
        .groupBy(*POLL_COLUMNS, "elements")
        .agg(
            F.expr("count(day) AS dated"),
            F.expr("sort_array(collect_set(day)) AS days"),
        )
        .selectExpr("*", "array_min(days) AS first_day", "array_max(days) AS last_day")
        .selectExpr(
            "snapshot_id",
            "endpoint_id",
            "elements - dated AS undated_elements",
            "first_day",
            "last_day",
            "datediff(last_day, first_day) + 1 - size(days) AS missing_days",
            f"array_max({day_diffs_sql}) - 1 AS longest_gap",
            "datediff(date(fetched_at), last_day) AS age_days",
        )
    )
