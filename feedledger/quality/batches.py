"""Profiling of raw batches: invalid values, differences between loaders and changes between revisions."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.fields import (
    is_unparseable,
    is_blank,
    is_too_long,
    parse_date,
    parse_rate,
)
from feedledger.operators.changes import align_versions, flag_presence
from feedledger.operators.groups import spread
from feedledger.operators.ordered import with_lag
from feedledger.operators.quotes import parse_quotes
from feedledger.schemas import (
    FEED_DAY_KEY,
    LABEL_COLUMNS,
    RATE_TYPE,
    RATE_COLUMNS,
    RAW_BATCH_KEY,
)


def find_loader_mismatches(raw: DataFrame) -> DataFrame:
    """Return the batches for which the strict and lenient loaders would store different row counts.

    A loader's count is null if it would reject the batch.
    """
    strict_fails = "bool_or(bad_date OR bad_rate OR too_long AND NOT incomplete)"
    lenient_fails = "bool_or(co_moeda IS NULL OR too_long OR oversized_rate)"
    return (
        parse_quotes(spread(raw))
        .groupBy(RAW_BATCH_KEY)
        .agg(
            F.expr("count(*) AS rows_read"),
            F.expr(
                f"if({strict_fails}, NULL, count_if(NOT incomplete)) AS strict_rows"
            ),
            F.expr(f"if({lenient_fails}, NULL, count(*)) AS lenient_rows"),
        )
        .filter("strict_rows IS DISTINCT FROM lenient_rows")
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute row, blank, invalid and distinct counts and the maximum length per feed and text field."""
    field_exprs = {
        **{
            name: f"if({is_blank(name)}, NULL, {name})"
            for name in ["dt_referencia", *RATE_COLUMNS]
        },
        **{name: f"nullif({name}, '')" for name in LABEL_COLUMNS},
    }
    is_bad = f"""CASE WHEN field_name IN {tuple(LABEL_COLUMNS)} THEN {is_too_long("text")}
                   WHEN field_name = 'dt_referencia' THEN {is_unparseable("text", parse_date("text"))}
                   ELSE {is_unparseable("text", parse_rate("text"))} END"""
    return (
        spread(raw)
        .selectExpr(
            "feed_id", *(f"{expr} AS {name}" for name, expr in field_exprs.items())
        )
        .unpivot("feed_id", list(field_exprs), "field_name", "text")
        .groupBy("feed_id", "field_name", "text")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("feed_id", "field_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(text IS NULL, copies, 0)) AS null_count"),
            F.expr(f"sum(if({is_bad}, copies, 0)) AS bad_count"),
            F.expr("count(text) AS distinct_count"),
            F.expr("max(length(text)) AS max_length"),
        )
    )


def measure_float_precision_loss(raw: DataFrame) -> DataFrame:
    """Count the rates per code that a 32-bit float round trip would change, and report the maximum error."""
    return (
        spread(raw.filter("co_moeda IS NOT NULL"))
        .unpivot("co_moeda", RATE_COLUMNS, "field_name", "text")
        .selectExpr("co_moeda", f"{parse_rate('text')} AS rate")
        # A rate just under the decimal limit rounds past it as a float, so allow one extra digit of precision.
        .selectExpr(
            "co_moeda",
            "abs(cast(cast(rate AS float) AS decimal(16,8)) - rate) AS error",
        )
        .groupBy("co_moeda")
        .agg(
            F.expr("count(error) AS rate_count"),
            F.expr("count_if(error > 0) AS changed_count"),
            F.expr(f"cast(max(error) AS {RATE_TYPE}) AS max_error"),
        )
        .filter("rate_count > 0")
    )


def diff_consecutive_batches(raw: DataFrame) -> DataFrame:
    """Return the codes each batch ``added``, ``removed`` or ``changed`` since the feed-day's previous batch.

    Rates are compared numerically, so formatting differences do not count as changes.
    """
    batch_pairs = with_lag(
        raw.select(RAW_BATCH_KEY).distinct(),
        FEED_DAY_KEY,
        ["extracted_at"],
        "previous_extracted_at",
    )
    rows_with_code = raw.filter("co_moeda IS NOT NULL")
    aligned = align_versions(
        rows_with_code,
        batch_pairs,
        FEED_DAY_KEY,
        "extracted_at",
        "previous_extracted_at",
    )
    diff_key = [*RAW_BATCH_KEY, "co_moeda", "previous_extracted_at"]
    kind = """CASE WHEN NOT bool_or(in_earlier) THEN 'added'
                   WHEN NOT bool_or(in_later) THEN 'removed'
                   WHEN bool_or(in_earlier != in_later) THEN 'changed' END"""
    return (
        flag_presence(
            parse_quotes(aligned).select(
                *diff_key, *LABEL_COLUMNS, *RATE_COLUMNS, "is_later"
            )
        )
        .groupBy(diff_key)
        .agg(F.expr(f"{kind} AS change_kind"))
        .filter("change_kind IS NOT NULL")
    )


def find_frequent_bad_values(raw: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the values that make up at least ``min_share`` of all invalid dates and rates, with estimated counts.

    Uses a fixed-size frequent-items sketch in a single pass. The estimation error is less than a
    quarter of ``min_share``, so no value below half of ``min_share`` is reported.
    """
    parsers = {"dt_referencia": parse_date, **dict.fromkeys(RATE_COLUMNS, parse_rate)}
    bad_values_sql = ", ".join(
        f"if({is_unparseable(name, parse(name))}, {name}, NULL)"
        for name, parse in parsers.items()
    )
    top_k_sql = f"approx_top_k(text, {ceil(2 / min_share)}, {ceil(100 / min_share)})"
    return (
        spread(raw)
        .selectExpr(f"explode(array({bad_values_sql})) AS text")
        .filter("text IS NOT NULL")
        .selectExpr(f"{top_k_sql} AS frequent", "count(*) AS total")
        .selectExpr("inline(frequent) AS (bad_text, approx_count)", "total")
        .filter(f"approx_count >= {0.75 * min_share} * total")
        .drop("total")
    )
