"""Quality checks and summaries of the target table that go beyond its column constraints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE
from feedledger.operators.counts import validate_row_counts, row_count
from feedledger.operators.groups import skew_aware_join
from feedledger.operators.medians import compute_group_medians
from feedledger.schemas import RATE_COLUMNS, STORED_QUOTES

_STORED_DAY_KEY = ["feed_id", "quote_date"]

# Well above double rounding error and well below the eighth decimal place, so a price exactly at the threshold passes.
_ROUNDING_TOLERANCE = 1e-14

# A sketch of the 2**14 lowest hashes is exact up to that many items, and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def check_daily_row_counts(
    quotes: DataFrame, lookback_days: int = 10, min_ratio: float = 0.75
) -> DataFrame:
    """Validate each stored feed-day's row count against the rolling median of the feed's preceding days."""
    lookback_window = (
        Window.partitionBy("feed_id")
        .orderBy("quote_date")
        .rowsBetween(-lookback_days, -1)
    )
    median_sql = (
        "(get(sizes, (size(sizes) - 1) >> 1) + get(sizes, size(sizes) >> 1)) / 2"
    )
    daily_counts = (
        row_count(_filter_dated_quotes(quotes), _STORED_DAY_KEY)
        .withColumn("sizes", F.sort_array(F.collect_list("qtd").over(lookback_window)))
        .selectExpr(*_STORED_DAY_KEY, "qtd", f"{median_sql} AS usual_qtd")
    )
    return validate_row_counts(
        daily_counts, F.expr(f"coalesce({min_ratio} * usual_qtd, 0)")
    )


def find_implausible_quotes(
    quotes: DataFrame, tolerance: float = 0.01, min_prices: int = 3
) -> DataFrame:
    """Return the rows that fail a plausibility check, with the first ``finding`` that applies.

    ``not_positive`` and ``crossed`` (buy above sell) are row-level checks. Rate and parity together
    also imply a price for the base currency, which must be consistent within a feed-day: a row whose
    relative deviation from the median exceeds ``tolerance`` is ``off_parity``.
    """
    row_finding = f"""CASE WHEN least({", ".join(RATE_COLUMNS)}) <= 0 THEN 'not_positive'
                           WHEN tx_compra > tx_venda OR par_compra > par_venda THEN 'crossed' END"""
    is_usable = " AND ".join(
        [
            "finding IS NULL",
            *(f"{name} IS NOT NULL" for name in ["dt_referencia", *RATE_COLUMNS]),
        ]
    )
    price = """CASE tp_moeda WHEN 'A' THEN double(tx_venda) * double(par_compra)
                             WHEN 'B' THEN try_divide(double(tx_venda), double(par_venda)) END"""
    flagged = quotes.selectExpr(
        *STORED_QUOTES, f"{QUOTE_DATE} AS quote_date", f"{row_finding} AS finding"
    )
    priced = flagged.selectExpr("*", f"if({is_usable}, {price}, NULL) AS price")
    median_prices = compute_group_medians(priced, _STORED_DAY_KEY, "price").filter(
        f"value_count >= {min_prices}"
    )
    is_off_parity = (
        f"abs(price - median) > double({tolerance + _ROUNDING_TOLERANCE!r}) * median"
    )
    return (
        skew_aware_join(priced, median_prices, _STORED_DAY_KEY)
        .selectExpr(
            *STORED_QUOTES,
            f"coalesce(finding, if({is_off_parity}, 'off_parity', NULL)) AS finding",
        )
        .filter("finding IS NOT NULL")
    )


def estimate_spread_quantiles(
    quotes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each code's median, 95th and 99th percentile spread, as a fraction of the sell rate."""
    relative_spread = "double(tx_venda - tx_compra) / double(tx_venda)"
    return (
        quotes.filter("tx_compra > 0 AND tx_venda >= tx_compra")
        .groupBy("co_moeda")
        .agg(
            F.expr("count(*) AS quote_count"),
            F.expr(
                f"approx_percentile({relative_spread}, array(0.5, 0.95, 0.99), {int(1 / rank_error)}) AS estimates"
            ),
        )
        .selectExpr(
            "co_moeda",
            "quote_count",
            "estimates[0] AS p50",
            "estimates[1] AS p95",
            "estimates[2] AS p99",
        )
    )


def estimate_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Estimate the distinct feeds, rate series and series-days per month and overall (period ``all``).

    The table is scanned once, and the overall figures come from merging the monthly sketches. Theta
    sketches are used because the estimate of Spark's HLL sketch depends on row order.
    """
    distinct_exprs = {
        "approx_feeds": "feed_id",
        "approx_series": "xxhash64(feed_id, co_moeda)",
        "approx_series_days": "xxhash64(feed_id, co_moeda, quote_date)",
    }
    monthly_sketches = (
        _filter_dated_quotes(quotes)
        .groupBy(F.expr("trunc(quote_date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"theta_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}")
                for name, expr in distinct_exprs.items()
            ),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*",
            "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS period_name",
        )
        .groupBy("period_name")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(
                    f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
                )
                for name in distinct_exprs
            ),
        )
    )


def _filter_dated_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.filter("dt_referencia IS NOT NULL").withColumn(
        "quote_date", F.expr(QUOTE_DATE)
    )
