"""Cross-feed market metrics: the consensus rate per currency and day, and correlations between currencies."""

import sys
from decimal import Decimal
from math import ceil

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.groups import skew_aware_join
from feedledger.operators.medians import compute_group_medians
from feedledger.rates.closes import get_daily_closes
from feedledger.session import materialize, get_task_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_DAY_KEY = ["co_moeda", "quote_date"]
CODES_PER_BLOCK = 128
OUTLIER_TOLERANCE = Decimal("0.02")


def compute_consensus(
    quotes: DataFrame, tolerance: Decimal = OUTLIER_TOLERANCE
) -> DataFrame:
    """Compute the exact median close across feeds per currency code and day, counting outliers beyond ``tolerance``."""
    closes = materialize(get_daily_closes(quotes).drop("feed_id"))
    return (
        skew_aware_join(
            closes,
            compute_group_medians(closes, CODE_DAY_KEY, "close_rate"),
            CODE_DAY_KEY,
        )
        .groupBy(CODE_DAY_KEY)
        .agg(
            F.expr("count(*) AS feed_count"),
            F.expr("double(max(median)) AS consensus_rate"),
            F.expr("min(close_rate) AS low_close"),
            F.expr("max(close_rate) AS high_close"),
            F.expr(f"count_if({_is_outlier(tolerance)}) AS outlier_feeds"),
        )
    )


def compute_feed_deviations(
    quotes: DataFrame, tolerance: Decimal = OUTLIER_TOLERANCE, min_feeds: int = 3
) -> DataFrame:
    """Compute how often and how far each feed's closes deviate from the consensus of at least ``min_feeds`` feeds.

    Deviations are relative to the consensus rate. ``mean_gap`` is signed and excludes outliers, so it
    shows whether a feed usually quotes high or low.
    """
    closes = materialize(get_daily_closes(quotes))
    medians = compute_group_medians(closes, CODE_DAY_KEY, "close_rate").where(
        f"value_count >= {min_feeds}"
    )
    deviation_expr = "double(close_rate - median) / double(median)"
    return (
        skew_aware_join(closes, medians, CODE_DAY_KEY, "inner")
        .selectExpr(
            "feed_id",
            f"{deviation_expr} AS gap",
            f"{_is_outlier(tolerance)} AS outlier",
        )
        .groupBy("feed_id")
        .agg(
            F.expr("count(*) AS compared_closes"),
            F.expr("count_if(outlier) AS outlier_closes"),
            F.expr("avg(gap) FILTER (WHERE NOT outlier) AS mean_gap"),
            F.expr("max(abs(gap)) AS widest_gap"),
        )
    )


def compute_consensus_returns(quotes: DataFrame) -> DataFrame:
    """Compute the daily ``log_return`` of each currency code's consensus rate, for consecutive calendar days only."""
    over_clause = "OVER (PARTITION BY co_moeda ORDER BY quote_date)"
    return (
        compute_group_medians(
            materialize(get_daily_closes(quotes).drop("feed_id")),
            CODE_DAY_KEY,
            "close_rate",
        )
        .selectExpr(
            *CODE_DAY_KEY,
            f"ln(double(median) / double(lag(median) {over_clause})) AS log_return",
            f"datediff(quote_date, lag(quote_date) {over_clause}) AS gap",
        )
        .where("gap = 1")
        .drop("gap")
    )


def correlations(
    quotes: DataFrame, least_days: int = 20, codes_per_block: int = CODES_PER_BLOCK
) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of codes with at least ``least_days`` days in common.

    The correlation is null if either series is constant. Codes are hashed into buckets, and each block of
    the matrix is computed from matrix products of two buckets. This avoids generating a row per pair
    and day, and a task holds at most one value per code and calendar day for two buckets.
    """
    returns = compute_consensus_returns(quotes).selectExpr(
        "*", "count(*) OVER (PARTITION BY co_moeda) AS days"
    )
    returns = materialize(returns.where(f"days >= {least_days}").drop("days"))
    num_buckets = max(
        1, ceil(returns.select("co_moeda").distinct().count() / codes_per_block)
    )
    block_key = ["down", "across"]
    return (
        returns.selectExpr(
            "*",
            f"pmod(hash(co_moeda), {num_buckets}) AS band",
            f"explode(sequence(0, {num_buckets - 1})) AS other",
        )
        .selectExpr(
            "* EXCEPT (other)",
            "least(band, other) AS down",
            "greatest(band, other) AS across",
        )
        .repartition(get_task_count(quotes.sparkSession), *block_key)
        .groupBy(block_key)
        .applyInPandas(
            lambda key, pdf: _correlate_block(pdf, *key, least_days),
            "code_a int, code_b int, common_days bigint, correlation double",
        )
    )


def _is_outlier(tolerance: Decimal) -> str:
    return f"abs(close_rate - median) > {tolerance} * median"


def _correlate_block(
    pdf: pd.DataFrame, left_bucket: int, right_bucket: int, least_days: int
) -> pd.DataFrame:
    returns = pdf.pivot(
        index=["band", "co_moeda"], columns="quote_date", values="log_return"
    )
    buckets, codes = (
        returns.index.get_level_values(level).to_numpy() for level in range(2)
    )
    left = buckets == left_bucket
    right = buckets == right_bucket
    not_null = returns.notna().to_numpy(float)
    common_days = not_null[left] @ not_null[right].T

    def compute_moments(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unnormalized covariance and product of variances for each pair over its common days."""
        left_sum = values[left] @ not_null[right].T
        right_sum = not_null[left] @ values[right].T
        left_variance = (
            common_days * (values[left] ** 2 @ not_null[right].T) - left_sum**2
        )
        right_variance = (
            common_days * (not_null[left] @ values[right].T ** 2) - right_sum**2
        )
        return (
            common_days * (values[left] @ values[right].T) - left_sum * right_sum,
            left_variance * right_variance,
        )

    covariance, variance_product = compute_moments(
        returns.sub(returns.median(axis=1), axis=0).fillna(0).to_numpy()
    )
    # Sums of small integers are exact, so ranks distinguish a constant series from floating-point error.
    _, rank_variance_product = compute_moments(
        returns.rank(axis=1, method="dense").fillna(0).to_numpy()
    )
    correlation = np.clip(
        covariance
        / np.sqrt(np.where(rank_variance_product > 0, variance_product, np.nan)),
        -1,
        1,
    )

    left_codes, right_codes = np.meshgrid(codes[left], codes[right], indexing="ij")
    pair_mask = (common_days >= least_days) & (
        (left_codes < right_codes) | (left_bucket != right_bucket)
    )
    return pd.DataFrame(
        {
            "code_a": np.minimum(left_codes, right_codes)[pair_mask],
            "code_b": np.maximum(left_codes, right_codes)[pair_mask],
            "common_days": common_days[pair_mask].astype("int64"),
            "correlation": correlation[pair_mask],
        }
    )
