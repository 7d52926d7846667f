"""Time series reports per feed and currency."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedledger.rates.closes import series_window, get_daily_closes, with_streak_ids
from feedledger.schemas import SERIES_KEY, SERIES_DAY_KEY


def get_current_rates(quotes: DataFrame) -> DataFrame:
    """Return each series' latest and previous close, and how many days it lags behind its feed's latest date."""
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("quote_date"))
    # Filtering on rank first lets Spark shuffle only two closes per series from each task.
    last_two_closes = (
        get_daily_closes(quotes)
        .withColumn("age", F.row_number().over(recency_window))
        .filter("age <= 2")
    )
    latest_rates = last_two_closes.groupBy(SERIES_KEY).agg(
        F.expr("max(quote_date) AS quote_date"),
        F.expr("max(close_rate) FILTER (WHERE age = 1) AS close_rate"),
        F.expr("max(close_rate) FILTER (WHERE age = 2) AS previous_close"),
    )
    # Each feed's window partition holds only one row per currency, regardless of history length.
    latest_feed_date = F.max("quote_date").over(Window.partitionBy("feed_id"))
    return latest_rates.withColumn(
        "days_behind", F.datediff(latest_feed_date, "quote_date")
    )


def detect_spikes(quotes: DataFrame, factor: Decimal = Decimal("1.1")) -> DataFrame:
    """Return closes more than ``factor`` times above or below both adjacent closes. Level shifts are not flagged."""
    direction_expr = f"""CASE WHEN close_rate > {factor} * greatest(previous_close, next_close) THEN 'up'
                         WHEN least(previous_close, next_close) > {factor} * close_rate THEN 'down' END"""
    adjacent_closes = {
        "previous_close": F.lag("close_rate").over(series_window()),
        "next_close": F.lead("close_rate").over(series_window()),
    }
    return (
        get_daily_closes(quotes)
        .withColumns(adjacent_closes)
        .withColumn("direction", F.expr(direction_expr))
        .dropna(subset=[*adjacent_closes, "direction"])
    )


def find_constant_rate_streaks(quotes: DataFrame, min_closes: int = 5) -> DataFrame:
    """Find streaks of at least ``min_closes`` identical closes in each series. Missing days do not break a streak."""
    return (
        with_streak_ids(get_daily_closes(quotes), "close_rate", "stretch")
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.expr("min(quote_date) AS first_day"),
            F.expr("max(quote_date) AS last_day"),
            F.expr("count(*) AS closes"),
            F.expr("min(close_rate) AS close_rate"),
        )
        .filter(f"closes >= {min_closes}")
        .drop("stretch")
    )


def compute_rolling_statistics(quotes: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute log returns, and the mean and volatility over ``window_size`` closes (null until the window is full)."""
    series_spec = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY quote_date"
    rolling_spec = f"{series_spec} ROWS {window_size - 1} PRECEDING"
    return (
        get_daily_closes(quotes)
        .withColumn("level", F.expr("double(close_rate)"))
        .withColumn(
            "log_return", F.expr(f"ln(level / lag(level) OVER ({series_spec}))")
        )
        .withColumn("seen", F.expr(f"row_number() OVER ({series_spec})"))
        .selectExpr(
            *SERIES_DAY_KEY,
            "close_rate",
            "log_return",
            f"if(seen >= {window_size}, avg(level) OVER ({rolling_spec}), NULL) AS moving_mean",
            f"if(seen > {window_size}, stddev_samp(log_return) OVER ({rolling_spec}), NULL) AS volatility",
        )
    )


def summarize_by_month(quotes: DataFrame) -> DataFrame:
    """Compute the first, last, lowest, highest and mean close per series and month. Days are weighted equally."""
    return (
        get_daily_closes(quotes)
        .groupBy(*SERIES_KEY, F.expr("trunc(quote_date, 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS closes"),
            F.expr("min_by(close_rate, quote_date) AS first_close"),
            F.expr("max_by(close_rate, quote_date) AS last_close"),
            F.expr("min(close_rate) AS low_close"),
            F.expr("max(close_rate) AS high_close"),
            F.expr("double(sum(close_rate)) / count(*) AS mean_close"),
        )
    )


def get_top_movers(quotes: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` codes per feed and month by relative change, up or down, from first to last close."""
    rank_window = Window.partitionBy("feed_id", "month_start").orderBy(
        F.abs("change").desc(), "co_moeda"
    )
    return (
        summarize_by_month(quotes)
        .filter("closes >= 2")
        # Use decimal arithmetic so that ties at the sixth decimal place always round away from zero.
        .withColumn(
            "change", F.expr("round((last_close - first_close) / first_close, 6)")
        )
        .withColumn("move_rank", F.row_number().over(rank_window))
        .filter(f"move_rank <= {top_n}")
        .selectExpr(
            "feed_id",
            "month_start",
            "move_rank",
            "co_moeda",
            "double(change) AS relative_change",
        )
    )
