"""Checks on downloaded files: content profiling, duplicate detection and reconciliation with the target."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.fields import (
    INTEGER_PATTERN,
    DOT_DECIMAL_PATTERN,
    is_blank,
    matches_trimmed,
)
from feedledger.functions.responses import HAS_FILE, file_lines
from feedledger.functions.times import QUOTE_DATE
from feedledger.operators.components import connected_components
from feedledger.operators.groups import get_max_row_per_group, spread
from feedledger.operators.quotes import (
    filter_loadable_quotes,
    parse_quotes,
    with_defect,
)
from feedledger.schemas import FEED_DAY_KEY, FETCH_ORDER, FILE_FIELDS
from feedledger.sources.files import (
    filter_downloaded_files,
    get_latest_files,
    read_lines,
    with_fields,
)

# Ordered from narrowest to widest: each type can hold the values of those before it.
_TYPES = ("empty", "integer", "double", "string")

_LINE_CLASSES = {
    "lines_read": "true",
    "bad_lines": "defect IN ('bad_date', 'bad_code', 'bad_rate')",
    "incomplete_lines": "defect = 'incomplete'",
    "long_lines": "defect = 'too_long'",
    "other_day_lines": "defect = 'other_day'",
    "loadable_lines": "defect IS NULL",
}

# Compare files by hash to avoid shuffling their content. The hash of an empty file is null.
_CONTENT_HASH_SQL = "if(length(content) > 0, unhex(sha2(content, 256)), NULL)"


def preview_latest_files(fetches: DataFrame, num_lines: int = 5) -> DataFrame:
    """Return the first lines of each feed's latest file, with the fields unparsed."""
    latest_files = get_max_row_per_group(
        filter_downloaded_files(fetches), ["feed_id"], ["run_date", *FETCH_ORDER]
    )
    lines = read_lines(latest_files).filter(f"line_no <= {num_lines}")
    return lines.select("feed_id", "line_no", "fetch_id", "run_date", *FILE_FIELDS)


def infer_field_types(fetches: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each file and field, and count the blanks.

    This mirrors a reader using schema inference, so a decimal comma makes a field a string.
    """

    def build_summary_sql(field: str) -> str:
        rank = f"""CASE WHEN {is_blank(field)} THEN 0
                        WHEN {matches_trimmed(field, INTEGER_PATTERN)} THEN 1
                        WHEN {matches_trimmed(field, DOT_DECIMAL_PATTERN)} THEN 2 ELSE 3 END"""
        return f"""struct('{field}' AS field_name,
                          array{_TYPES}[max({rank})] AS inferred_type,
                          count_if({is_blank(field)}) AS null_count)"""

    return (
        read_lines(filter_downloaded_files(fetches))
        .groupBy("fetch_id")
        .agg(
            F.expr(f"array({', '.join(map(build_summary_sql, FILE_FIELDS))}) AS fields")
        )
        .selectExpr("fetch_id", "inline(fields)")
    )


def count_lines_by_defect(fetches: DataFrame) -> DataFrame:
    """Count each file's lines by their first defect, along with the number of duplicate lines."""
    decoded = spread(filter_downloaded_files(fetches)).selectExpr(
        "fetch_id", *FEED_DAY_KEY, f"{file_lines('content')} AS lines"
    )
    decoded = decoded.withColumn(
        "different_lines", F.expr("size(array_distinct(lines))")
    )
    lines = with_fields(
        decoded.selectExpr("* EXCEPT (lines)", "explode_outer(lines) AS line_text")
    )
    return (
        with_defect(parse_quotes(lines))
        .groupBy("fetch_id", *FEED_DAY_KEY, "different_lines")
        .agg(
            *(
                F.expr(f"count(line_text) FILTER (WHERE {predicate}) AS {name}")
                for name, predicate in _LINE_CLASSES.items()
            )
        )
        .selectExpr(
            "fetch_id",
            *FEED_DAY_KEY,
            *_LINE_CLASSES,
            "lines_read - different_lines AS repeated_lines",
        )
    )


def find_duplicate_files(fetches: DataFrame) -> DataFrame:
    """Return the feed-days whose latest file is byte-identical to the same feed's file for an earlier day."""
    file_hashes = get_latest_files(
        fetches.withColumn("content", F.expr(_CONTENT_HASH_SQL))
    ).filter("content IS NOT NULL")
    return (
        file_hashes.withColumn(
            "first_run_date",
            F.min("run_date").over(Window.partitionBy("feed_id", "content")),
        )
        .filter("first_run_date < run_date")
        .select(*FEED_DAY_KEY, "fetch_id", "first_run_date")
    )


def group_mirror_feeds(fetches: DataFrame) -> DataFrame:
    """Group feeds that are linked, directly or transitively, by serving identical files for the same day."""
    file_hashes = fetches.selectExpr(
        "feed_id", f"if({HAS_FILE}, {_CONTENT_HASH_SQL}, NULL) AS digest", "run_date"
    )
    file_hashes = file_hashes.withColumn(
        "run_date", F.expr("if(digest IS NULL, NULL, run_date)")
    )
    return connected_components(
        file_hashes, "feed_id", ["run_date", "digest"]
    ).withColumnRenamed("root", "group_id")


def compare_with_target(fetches: DataFrame, quotes: DataFrame) -> DataFrame:
    """Reconcile the loadable lines of each feed-day's latest file with its stored rows, by currency code.

    Sell rates are compared with a relative tolerance of 1e-6, which exceeds the error from staging them as floats.
    """
    lines = filter_loadable_quotes(read_lines(get_latest_files(fetches)))
    file_rows = lines.selectExpr(*FEED_DAY_KEY, "co_moeda", "tx_venda", "true AS filed")
    stored_rows = quotes.selectExpr(
        "feed_id", f"{QUOTE_DATE} AS run_date", "co_moeda", "tx_venda", "false AS filed"
    )
    # Add a marker row with no code for each feed-day that has a file, even an empty one.
    file_markers = fetches.filter(HAS_FILE).selectExpr(
        *FEED_DAY_KEY, "true AS has_file"
    )
    # The distinct dates are few enough to broadcast, which avoids shuffling the rest of the history.
    stored_rows = stored_rows.join(
        F.broadcast(file_markers.select("run_date").distinct()), "run_date", "left_semi"
    )
    rate_changed = (
        "stored_rate IS NULL OR abs(stored_rate - file_rate) * 1000000 > abs(file_rate)"
    )
    metrics = {
        "file_rows": "sum(file_count)",
        "stored_rows": "sum(stored_count)",
        "only_in_file": "count_if(file_count > 0 AND stored_count = 0)",
        "only_in_table": "count_if(file_count = 0 AND stored_count > 0)",
        "changed_codes": f"count_if(file_count > 0 AND stored_count > 0 AND ({rate_changed}))",
    }
    return (
        file_rows.unionByName(stored_rows)
        .unionByName(file_markers, allowMissingColumns=True)
        .groupBy(*FEED_DAY_KEY, "co_moeda")
        .agg(
            F.expr("bool_or(has_file) AS has_file"),
            F.expr("count_if(filed) AS file_count"),
            F.expr("count_if(NOT filed) AS stored_count"),
            F.expr("max(tx_venda) FILTER (WHERE filed) AS file_rate"),
            F.expr("max(tx_venda) FILTER (WHERE NOT filed) AS stored_rate"),
        )
        .groupBy(FEED_DAY_KEY)
        .agg(
            F.expr("bool_or(has_file) AS has_file"),
            *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items()),
        )
        .filter("has_file")
        .drop("has_file")
        .selectExpr(
            "*",
            "file_rows != stored_rows OR only_in_file + only_in_table + changed_codes > 0 AS needs_reload",
        )
    )
