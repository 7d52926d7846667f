"""Rate reports exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedledger.rates import conversion, currencies, market, series
from feedledger.sources.tables import read_table


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate for each feed and currency, with its staleness in days."""
    return series.get_current_rates(read_table(spark, data_dir, "stored_quotes"))


def rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day spikes and dips, such as those caused by a misplaced decimal separator."""
    return series.detect_spikes(read_table(spark, data_dir, "stored_quotes"))


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks during which a feed published an unchanged rate."""
    return series.find_constant_rate_streaks(
        read_table(spark, data_dir, "stored_quotes")
    )


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its log return, moving average and rolling volatility."""
    return series.compute_rolling_statistics(
        read_table(spark, data_dir, "stored_quotes")
    )


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean, opening, closing, lowest and highest rates for accounting."""
    return series.summarize_by_month(read_table(spark, data_dir, "stored_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three currencies with the largest relative change per feed and month."""
    return series.get_top_movers(read_table(spark, data_dir, "stored_quotes"))


def currency_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currencies added to or removed from a feed between consecutive loaded days."""
    return currencies.detect_code_changes(read_table(spark, data_dir, "stored_quotes"))


def currency_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and symbol history of each currency code in each feed."""
    return currencies.build_label_history(read_table(spark, data_dir, "stored_quotes"))


def currency_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes each currency has had in a feed, across renumberings and symbol changes."""
    return currencies.build_currency_lineage(
        read_table(spark, data_dir, "stored_quotes")
    )


def calendar_rates(
    spark: SparkSession, data_dir: str, max_fill_days: int = conversion.MAX_FILL_DAYS
) -> DataFrame:
    """Return a rate for each calendar day, forward-filled from the last close."""
    return conversion.build_rate_calendar(
        read_table(spark, data_dir, "stored_quotes"), max_fill_days
    )


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's current cross rates between foreign currencies."""
    return conversion.cross_rate_tables(read_table(spark, data_dir, "stored_quotes"))


def consensus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median rate across feeds per currency and day, with the number of outlier feeds."""
    return market.compute_consensus(read_table(spark, data_dir, "stored_quotes"))


def feed_consensus_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often, and in which direction, each feed deviates from the consensus."""
    return market.compute_feed_deviations(read_table(spark, data_dir, "stored_quotes"))


def currency_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise currency correlations, based on the daily returns of their consensus rates."""
    return market.correlations(read_table(spark, data_dir, "stored_quotes"))
