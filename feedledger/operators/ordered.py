"""Order-dependent operations that avoid sorting a large group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedledger.operators.groups import split_hot_groups
from feedledger.session import materialize

Order = Sequence[str | Column]

# Spark documents the lower 33 bits of monotonically_increasing_id as the row index within the partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    agg_func: Callable[[str], Column],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the SQL expression ``value_expr`` aggregated over the preceding rows of the group.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and ``order_cols`` must be unique within a group.
    Regular groups use a plain window. Hot groups are split into evenly sized range partitions, and each
    partition that continues a group is seeded with one row holding the aggregate of the preceding partitions.
    """
    regular_df, hot_df = split_hot_groups(
        materialize(df.withColumn("_value", F.expr(value_expr))), group_cols
    )
    result_df = regular_df.withColumn(
        output_col, agg_func("_value").over(_preceding_window(group_cols, order_cols))
    ).drop("_value")
    if hot_df is None:
        return result_df

    partitioned_df = materialize(_range_partition(hot_df, [*group_cols, *order_cols]))
    seed_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(
                    _preceding_window(group_cols, ["_range"])
                ),
                "_carried": F.lit(True),
            }
        )
    )
    partition_window = _preceding_window(
        [*group_cols, "_range"], [F.asc_nulls_last("_carried"), *order_cols]
    )
    seeded_df = partitioned_df.unionByName(seed_df, allowMissingColumns=True)
    seeded_df = seeded_df.withColumn(
        output_col, agg_func("_value").over(partition_window)
    )
    return result_df.unionByName(
        seeded_df.filter("_carried IS NULL").select(result_df.columns)
    )


def with_lag(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the previous row's value of the last order column, or null for a group's first row."""
    lagged_df = with_preceding_aggregate(
        df,
        group_cols,
        order_cols,
        F.max,
        f"struct({', '.join(order_cols)})",
        output_col,
    )
    return lagged_df.withColumn(output_col, F.col(f"{output_col}.{order_cols[-1]}"))


def with_row_number(
    df: DataFrame,
    order_cols: Order,
    output_col: str,
    first: int = 1,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add ``output_col``: a consecutive global row number in the given order, starting at ``first``.

    Range partitions are sorted in parallel, and only their row counts are collected to the driver.
    ``df`` is evaluated twice, so materialize it first if it is expensive. ``keep`` persists the sorted rows.
    """
    partitioned_df = _range_partition(df, order_cols).sortWithinPartitions(*order_cols)
    partitioned_df = keep(
        partitioned_df.withColumn(output_col, F.expr(_ROW_INDEX_IN_PARTITION))
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return partitioned_df.withColumn(
        output_col, F.expr(f"{offset_expr} + {output_col}")
    ).drop("_range")


def _range_partition(df: DataFrame, order_cols: Order) -> DataFrame:
    return df.repartitionByRange(*order_cols).withColumn(
        "_range", F.spark_partition_id()
    )


def _preceding_window(group_cols: Sequence[str], order_cols: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
