"""Currency conversion: forward-filled daily rates, cross rates and payment conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.times import QUOTE_DATE
from feedledger.operators.groups import skew_aware_join
from feedledger.rates.closes import (
    series_window,
    get_daily_closes,
    get_last_close_dates,
    filter_priced_quotes,
)
from feedledger.schemas import SERIES_KEY
from feedledger.session import materialize, get_task_count

MAX_FILL_DAYS = 7
CODES_PER_BLOCK = 512


def forward_fill_closes(
    quotes: DataFrame, max_fill_days: int = MAX_FILL_DAYS
) -> DataFrame:
    """Forward-fill each close to every ``calendar_date`` until the next close, for up to ``max_fill_days`` extra days."""
    fill_end_sql = (
        f"least(date_add(quote_date, {max_fill_days}), date_sub(next_date, 1))"
    )
    return (
        get_daily_closes(quotes)
        .withColumn("next_date", F.lead("quote_date").over(series_window()))
        .selectExpr(
            *SERIES_KEY,
            f"explode(sequence(quote_date, {fill_end_sql})) AS calendar_date",
            "close_rate",
            "quote_date",
        )
    )


def build_rate_calendar(
    quotes: DataFrame, max_fill_days: int = MAX_FILL_DAYS
) -> DataFrame:
    """Return daily rates up to the table's latest close, forward-filled over weekends, holidays and missing files."""
    max_close_date = filter_priced_quotes(quotes).select(F.max("quote_date")).scalar()
    return (
        forward_fill_closes(quotes, max_fill_days)
        .filter(F.col("calendar_date") <= max_close_date)
        .withColumn("carried", F.expr("quote_date < calendar_date"))
    )


def convert_payments(
    payments: DataFrame, quotes: DataFrame, max_fill_days: int = MAX_FILL_DAYS
) -> DataFrame:
    """Add ``quote_date``, ``close_rate`` and ``home_amount`` using the latest close as of each payment date.

    Payments must have ``feed_id``, ``co_moeda``, ``pay_date`` and ``amount``. Those without a recent
    close get nulls. Forward-filling the closes turns the as-of join into an equi-join.
    """
    rates = forward_fill_closes(quotes, max_fill_days).withColumnRenamed(
        "calendar_date", "pay_date"
    )
    return payments.join(rates, [*SERIES_KEY, "pay_date"], "left").selectExpr(
        *payments.columns,
        "quote_date",
        "close_rate",
        "amount * close_rate AS home_amount",
    )


def cross_rate_tables(
    quotes: DataFrame, codes_per_block: int = CODES_PER_BLOCK
) -> DataFrame:
    """Compute each feed's cross rates between all pairs of codes that have a close on its latest day.

    The output is quadratic in the number of codes. The self-join is split into square blocks, each
    with its own join key, so that a feed with very many codes is distributed across tasks.
    """
    last_day_quotes = skew_aware_join(
        quotes, get_last_close_dates(quotes), ["feed_id"], "inner"
    ).filter(f"{QUOTE_DATE} = last_day")
    closes = materialize(get_daily_closes(last_day_quotes))
    band_counts = closes.groupBy("feed_id").agg(
        F.expr(f"int(ceil(count(*) / {codes_per_block})) AS bands")
    )
    banded = skew_aware_join(closes, band_counts, ["feed_id"]).selectExpr(
        "*",
        "pmod(hash(co_moeda), bands) AS own_band",
        "explode(sequence(0, bands - 1)) AS other_band",
    )
    from_rates = banded.withColumnsRenamed(
        {
            "own_band": "down",
            "other_band": "across",
            "co_moeda": "from_code",
            "close_rate": "from_close",
        }
    )
    to_rates = banded.selectExpr(
        "feed_id",
        "other_band AS down",
        "own_band AS across",
        "co_moeda AS to_code",
        "close_rate AS to_close",
    )
    # Set the partition count explicitly, since Spark would base it on the small input rather than the output.
    join_key = ["feed_id", "down", "across"]
    num_partitions = get_task_count(quotes.sparkSession)
    return (
        from_rates.repartition(num_partitions, *join_key)
        .join(to_rates.repartition(num_partitions, *join_key), join_key)
        .filter("from_code != to_code")
        .withColumn("cross_rate", F.expr("double(from_close) / double(to_close)"))
        .select("feed_id", "from_code", "to_code", "quote_date", "cross_rate")
    )
