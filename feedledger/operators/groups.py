"""Skew-resistant grouping and join operations, for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedledger.session import materialize

HOT_GROUP_SETTING = "spark.feedledger.hotGroupRows"
HOT_GROUP_ROWS = 50_000

PARSE_TASKS_SETTING = "spark.feedledger.parseTasks"


def get_max_row_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the maximum row of each group, along with any extra aggregates.

    Rows are compared by ``order_cols`` and then by their remaining columns, with nulls lowest, so the
    result does not depend on input order. Partial aggregation shuffles one candidate per group per task.
    """
    compare_cols = [
        *order_cols,
        *(name for name in df.columns if name not in {*group_cols, *order_cols}),
    ]
    max_df = df.groupBy(*group_cols).agg(
        F.expr(f"max(struct({', '.join(compare_cols)})) AS _best"), *extra_aggs
    )
    return max_df.select(*group_cols, "_best.*", *max_df.columns[len(group_cols) + 1 :])


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one or two rows per key, allowing Spark to split skewed keys across tasks.

    Adaptive query execution does not split a join that shares its shuffle with an upstream or downstream
    aggregation or window on the same keys. A null-safe comparison uses a different partitioning, so
    the join gets its own shuffles. Spark still broadcasts ``lookup_df`` if it is small enough.
    """
    key_aliases = {name: f"_key_{name}" for name in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def split_hot_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups, which are too large for a single task.

    The threshold is ``spark.feedledger.hotGroupRows``. Returns the regular rows and the hot rows, the
    latter with their group size in ``group_rows``. The second element is None if there are no hot groups.
    """
    threshold = int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    hot_keys_df = (
        df.groupBy(*group_cols)
        .agg(F.expr("count(*) AS group_rows"))
        .filter(f"group_rows > {threshold}")
    )
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = materialize(hot_keys_df)
    return skew_aware_join(df, hot_keys_df, group_cols, "left_anti"), skew_aware_join(
        df, hot_keys_df, group_cols, "inner"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition into ``spark.feedledger.parseTasks`` partitions, if set, before expensive parsing.

    Spark splits a scan by compressed size, so set this when highly compressed text leaves cores idle.
    """
    num_partitions = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_partitions)) if num_partitions else df
