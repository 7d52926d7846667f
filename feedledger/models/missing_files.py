"""Estimate the probability that a feed publishes no file on a given day, so that only unexpected gaps alert."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.functions.responses import HAS_FILE
from feedledger.schemas import FEED_DAY_KEY
from feedledger.session import materialize

# A day whose missing-file rate differs from its weekday's median by more than this is an outlier, such as a holiday.
ONE_OFF_GAP = 0.5

_WEEKDAY_EXPR = "weekday(run_date) AS weekday"


def label_missing_files(fetches: DataFrame) -> DataFrame:
    """Return one row per attempted feed-day, with ``is_missing`` true if no fetch returned a file."""
    return fetches.groupBy(FEED_DAY_KEY).agg(
        F.expr(f"count_if({HAS_FILE}) = 0 AS is_missing")
    )


@dataclass(frozen=True)
class MissingFileModel:
    """A beta-binomial model that shrinks each feed's missing rate on a weekday toward that weekday's pooled rate.

    Shrinkage is weak on weekdays where feeds differ systematically, such as Saturdays, and strong
    where files go missing at random.
    """

    by_feed: DataFrame
    by_weekday: DataFrame
    overall: float

    @classmethod
    def fit(cls, feed_days: DataFrame) -> Self:
        feed_days = materialize(feed_days.selectExpr("*", _WEEKDAY_EXPR))
        count_aggs = F.expr("count(*) AS tried"), F.expr(
            "count_if(is_missing) AS missed"
        )
        outlier_days = (
            feed_days.groupBy("weekday", "run_date")
            .agg(*count_aggs)
            .selectExpr(
                "*",
                "percentile(missed / tried, 0.5, tried) OVER (PARTITION BY weekday) AS norm",
            )
            .filter(f"abs(missed / tried - norm) > {ONE_OFF_GAP}")
        )
        # Safe to broadcast: there is at most one row for each calendar day.
        regular_days = feed_days.join(
            F.broadcast(outlier_days), "run_date", "left_anti"
        )
        by_feed = materialize(
            regular_days.groupBy("feed_id", "weekday").agg(*count_aggs)
        )

        # Intraclass correlation: how much more often two days of one feed are both missing than if independent.
        correlation = "(both_missed - rate * rate) / (rate * (1 - rate))"
        by_weekday = (
            by_feed.groupBy("weekday")
            .agg(
                F.expr("(sum(missed) + 0.5d) / (sum(tried) + 1) AS rate"),
                F.expr(
                    "try_divide(sum(missed * (missed - 1)), sum(tried * (tried - 1))) AS both_missed"
                ),
            )
            .selectExpr(
                "weekday",
                "rate",
                f"1 / least(greatest(coalesce({correlation}, 0.3), 0.02), 0.95) - 1 AS pull",
            )
        )
        overall_rate = by_feed.selectExpr(
            "coalesce(sum(missed) / sum(tried), 0.5d)"
        ).first()[0]
        return cls(by_feed, by_weekday, overall_rate)

    def predict(self, feed_days: DataFrame) -> DataFrame:
        """Add ``missing_probability`` using only the feed and the date. Unseen feeds are also supported."""
        posterior_mean = (
            "(coalesce(missed, 0) + pull * rate) / (coalesce(tried, 0) + pull)"
        )
        weekday_priors = F.broadcast(self.by_weekday)
        return (
            feed_days.selectExpr("*", _WEEKDAY_EXPR)
            .join(self.by_feed, ["feed_id", "weekday"], "left")
            .join(weekday_priors, "weekday", "left")
            .selectExpr(
                *feed_days.columns,
                f"coalesce({posterior_mean}, double({self.overall!r})) AS missing_probability",
            )
        )
