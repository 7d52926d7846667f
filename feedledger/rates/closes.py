"""Daily closes of each rate series, the basis of all rate reports.

Aggregating to closes leaves at most one row per series and calendar day, however many rows the table
holds. This bounds the partition size of window functions over a series.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE
from feedledger.schemas import SERIES_KEY, SERIES_DAY_KEY


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep the rows eligible to be a close (dated, with a positive sell rate) and add ``quote_date``."""
    return quotes.filter("dt_referencia IS NOT NULL AND tx_venda > 0").withColumn(
        "quote_date", F.expr(QUOTE_DATE)
    )


def get_daily_closes(quotes: DataFrame) -> DataFrame:
    """Return ``close_rate`` per feed, code and day: the last loaded positive sell rate, or the highest on a tie."""
    close_sql = "max(struct(dt_execucao_dag, tx_venda)).tx_venda AS close_rate"
    return filter_priced_quotes(quotes).groupBy(SERIES_DAY_KEY).agg(F.expr(close_sql))


def get_last_close_dates(quotes: DataFrame) -> DataFrame:
    """Return ``last_day`` per feed: the latest date with a close for any code."""
    return (
        filter_priced_quotes(quotes)
        .groupBy("feed_id")
        .agg(F.expr("max(quote_date) AS last_day"))
    )


def series_window() -> WindowSpec:
    """Return a window partitioned by feed and code and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("quote_date")


def with_streak_ids(df: DataFrame, value_sql: str, output_column: str) -> DataFrame:
    """Add ``output_column``, a streak id that starts at 1 per series and increments whenever ``value_sql`` changes."""
    current = F.expr(value_sql)
    flagged = df.withColumn(
        "_changed", ~current.eqNullSafe(F.lag(current).over(series_window()))
    )
    return flagged.withColumn(
        output_column, F.count_if("_changed").over(series_window())
    ).drop("_changed")
