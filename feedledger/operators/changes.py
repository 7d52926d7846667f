"""Change detection between successive versions of a dataset: batches, days or snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.groups import skew_aware_join


def align_versions(
    df: DataFrame,
    version_pairs: DataFrame,
    group_cols: Sequence[str],
    version_col: str,
    previous_col: str,
) -> DataFrame:
    """Assign each row to the earlier or later side of every version pair that its version belongs to.

    ``version_pairs`` maps each ``version_col`` value to its ``previous_col`` value. A row appears at most twice:
    under its own version with ``is_later`` true, and under the next with ``is_later`` false. Grouping the
    result by version pair and row key compares versions row by row, regardless of how large one of them is.
    """
    pair_sides = version_pairs.filter(f"{previous_col} IS NOT NULL").selectExpr(
        *group_cols,
        version_col,
        previous_col,
        f"stack(2, {version_col}, true, {previous_col}, false) AS (_source, is_later)",
    )
    return skew_aware_join(
        df.withColumnRenamed(version_col, "_source"),
        pair_sides,
        [*group_cols, "_source"],
        "inner",
    ).drop("_source")


def flag_presence(aligned_df: DataFrame) -> DataFrame:
    """Return the distinct aligned rows of each version pair, with ``in_earlier`` and ``in_later`` flags."""
    key_cols = [name for name in aligned_df.columns if name != "is_later"]
    return aligned_df.groupBy(key_cols).agg(
        F.expr("bool_or(NOT is_later) AS in_earlier"),
        F.expr("bool_or(is_later) AS in_later"),
    )
