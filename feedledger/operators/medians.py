"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.groups import split_hot_groups
from feedledger.operators.ordered import with_preceding_aggregate


def compute_group_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    output_col: str = "median",
) -> DataFrame:
    """Return the count (``value_count``) and median of each group's non-null values, omitting all-null groups.

    For an even count, the median is the mean of the two middle values. Decimal input gives an exact
    decimal result. Spark's built-in ``median`` holds a whole group in one task, so group sizes are checked
    first and hot groups use cumulative counts of their distinct values. ``df`` is evaluated
    more than once, and ``group_cols`` must not contain nulls.
    """
    values_df = df.selectExpr(*group_cols, f"{value_expr} AS _number").filter(
        "_number IS NOT NULL"
    )
    regular_df, hot_df = split_hot_groups(values_df, group_cols)
    middle_values_df = _middle_values_in_memory(regular_df, group_cols)
    if hot_df is not None:
        middle_values_df = middle_values_df.unionByName(
            _middle_values_by_rank(hot_df, group_cols)
        )
    return middle_values_df.selectExpr(
        *group_cols, "value_count", f"(_lower + _upper) / 2 AS {output_col}"
    )


def _middle_values_in_memory(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return (
        values_df.groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("sort_array(collect_list(_number)) AS _sorted"),
        )
        .selectExpr(
            "*",
            "_sorted[(size(_sorted) - 1) >> 1] AS _lower",
            "_sorted[size(_sorted) >> 1] AS _upper",
        )
        .drop("_sorted")
    )


def _middle_values_by_rank(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    value_counts_df = values_df.groupBy(*group_cols, "_number").agg(
        F.expr("count(*) AS _copies"), F.expr("max(group_rows) AS _all")
    )
    return (
        with_preceding_aggregate(
            value_counts_df, group_cols, ["_number"], F.sum, "_copies", "_below"
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(_all) AS value_count"),
            F.expr(
                "max(_number) FILTER (WHERE coalesce(_below, 0) <= (_all - 1) div 2) AS _lower"
            ),
            F.expr(
                "max(_number) FILTER (WHERE coalesce(_below, 0) <= _all div 2) AS _upper"
            ),
        )
    )
