"""Named queries over a data directory that fit each model on historical data and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedledger.functions.times import date_literal
from feedledger.models.anomalies import QuoteBaselines
from feedledger.models.missing_files import MissingFileModel, label_missing_files
from feedledger.models.sell_rates import MarkupModel
from feedledger.models.trends import fit_trends
from feedledger.schemas import SERIES_KEY
from feedledger.sources.tables import read_table


def fit_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the trend of every rate series and forecast its rate for the next day."""
    return fit_trends(read_table(spark, data_dir, "stored_quotes"))


def impute_sell_rates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 1)
) -> DataFrame:
    """Predict the sell rate for rows that lack one, and for the holdout rows on or after ``cutoff``."""
    quotes = read_table(spark, data_dir, "stored_quotes").select(
        *SERIES_KEY, "dt_referencia", "tx_compra", "tx_venda"
    )
    model = MarkupModel.fit(quotes.filter(f"dt_referencia < {date_literal(cutoff)}"))
    quotes_to_score = quotes.filter(
        f"tx_compra > 0 AND (tx_venda IS NULL OR dt_referencia >= {date_literal(cutoff)})"
    )
    return model.predict(quotes_to_score)


def predict_missing_files(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 25)
) -> DataFrame:
    """Return each feed-day on or after ``cutoff``, with whether its file is missing and the predicted probability."""
    feed_days = label_missing_files(read_table(spark, data_dir, "quote_fetches"))
    model = MissingFileModel.fit(feed_days.filter(f"run_date < {date_literal(cutoff)}"))
    return model.predict(feed_days.filter(f"run_date >= {date_literal(cutoff)}"))


def score_quote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged quote's deviation from the stored history, with a reason for each suspect quote."""
    baselines = QuoteBaselines.fit(read_table(spark, data_dir, "stored_quotes"))
    return baselines.score(read_table(spark, data_dir, "staged_quotes"))
