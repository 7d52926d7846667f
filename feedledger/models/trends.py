"""Fit a trend to each rate series to forecast the rate in its next file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.rates.closes import get_daily_closes
from feedledger.schemas import SERIES_KEY


def fit_trends(quotes: DataFrame, min_closes: int = 10) -> DataFrame:
    """Fit a least-squares line to each series' log closing rates, and forecast the day after its last close."""
    regression_args = "ln(close_rate), unix_date(quote_date)"
    return (
        get_daily_closes(quotes)
        .groupBy(SERIES_KEY)
        .agg(
            F.expr("count(*) AS closes"),
            F.expr(f"regr_slope({regression_args}) AS slope"),
            F.expr(f"regr_intercept({regression_args}) AS intercept"),
            F.expr("date_add(max(quote_date), 1) AS forecast_date"),
        )
        .filter(f"closes >= {min_closes}")
        .selectExpr(
            *SERIES_KEY,
            "closes",
            "exp(slope) AS daily_factor",
            "forecast_date",
            "exp(intercept + slope * unix_date(forecast_date)) AS forecast_rate",
        )
    )
