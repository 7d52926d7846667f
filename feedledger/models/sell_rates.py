"""Impute a missing sell rate as the buy rate times its feed's typical markup."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from feedledger.operators.groups import skew_aware_join
from feedledger.operators.medians import compute_group_medians
from feedledger.schemas import SERIES_KEY
from feedledger.session import materialize

# With fewer quotes, the median is not robust to a single outlier.
MIN_QUOTES = 3


@dataclass(frozen=True)
class MarkupModel:
    """Sell-to-buy rate ratios. Medians make them robust to swapped rates and 10x errors in the history."""

    by_series: DataFrame
    by_feed: DataFrame
    by_code: DataFrame
    overall: float

    @classmethod
    def fit(cls, quotes: DataFrame) -> Self:
        valid_quotes = quotes.filter("tx_compra > 0 AND tx_venda > 0")
        by_series = materialize(
            compute_group_medians(
                valid_quotes,
                SERIES_KEY,
                "double(tx_venda) / double(tx_compra)",
                "series_markup",
            )
        )
        by_feed = compute_group_medians(
            by_series, ["feed_id"], "series_markup", "feed_markup"
        )
        by_code = materialize(
            compute_group_medians(
                by_series, ["co_moeda"], "series_markup", "code_markup"
            )
        )
        overall = compute_group_medians(
            by_code.selectExpr("0 AS market", "code_markup"), ["market"], "code_markup"
        ).first()
        tables = by_series.filter(f"value_count >= {MIN_QUOTES}"), by_feed, by_code
        return cls(
            *(table.drop("value_count") for table in tables),
            overall.median if overall else 1.0,
        )

    def predict(self, quotes: DataFrame) -> DataFrame:
        """Add ``predicted_venda`` using the most specific markup available: series, feed, currency code or overall."""
        with_markups = quotes.join(self.by_series, SERIES_KEY, "left")
        with_markups = skew_aware_join(
            skew_aware_join(with_markups, self.by_feed, ["feed_id"]),
            self.by_code,
            ["co_moeda"],
        )
        markup = f"coalesce(series_markup, feed_markup, code_markup, double({self.overall!r}))"
        return with_markups.selectExpr(
            *quotes.columns, f"double(tx_compra) * {markup} AS predicted_venda"
        )
