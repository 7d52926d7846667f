"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge count never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedledger.operators.groups import skew_aware_join
from feedledger.session import materialize


def connected_components(
    df: DataFrame, member_col: str, link_cols: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Group members that are connected, directly or transitively, by equal ``link_cols`` values.

    Returns one row per ``scope`` and ``member_col`` with ``root``, the smallest member of its component,
    and ``group_size``. Edges never cross scopes, and a row with a null in ``link_cols`` creates no edge.
    Each member is connected to the smallest member with the same link value instead of pairwise, so a
    value shared by a million members produces only a million edges.
    """
    member_links_df = materialize(df.select(*scope, member_col, *link_cols).distinct())
    min_member_df = (
        member_links_df.dropna(subset=list(link_cols))
        .groupBy(*scope, *link_cols)
        .agg(F.expr(f"min({member_col}) AS low"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges_df = skew_aware_join(
        member_links_df, min_member_df, [*scope, *link_cols], "inner"
    ).selectExpr(*scope, f"{member_col} AS high", "low")
    roots_df = component_roots(edges_df, scope).toDF(*scope, member_col, "root")
    sizes_df = roots_df.groupBy(*scope, "root").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members_df = (
        member_links_df.select(*scope, member_col)
        .distinct()
        .join(roots_df, [*scope, member_col], "left")
        .withColumn("root", F.coalesce("root", member_col))
    )
    return skew_aware_join(members_df, sizes_df, [*scope, "root"]).selectExpr(
        *scope, member_col, "root", "coalesce(group_size, 1) AS group_size"
    )


def component_roots(edges_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Given (``high``, ``low``) edges, map each non-root ``member`` to ``root``, its component's smallest member."""
    edges_df = materialize(edges_df.filter("high != low").distinct())
    while not _has_converged(edges_df, scope):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df, scope)), scope)
        )
    return edges_df.selectExpr(*scope, "high AS member", "low AS root")


def _large_star(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Replace each edge's ``low`` vertex with that vertex's smallest neighbour, if it has a smaller one."""
    min_neighbour_df = edges_df.groupBy(*scope, F.col("high").alias("low")).agg(
        F.expr("min(low) AS lowest")
    )
    return skew_aware_join(edges_df, min_neighbour_df, [*scope, "low"]).selectExpr(
        *scope, "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy(*scope, "high").agg(
        F.expr("min(low) AS lowest")
    )
    return (
        skew_aware_join(edges_df, min_neighbour_df, [*scope, "high"])
        .selectExpr(*scope, "if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _has_converged(edges_df: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every component is a star: any vertex with a smaller neighbour has no other neighbours."""
    return (
        edges_df.selectExpr(
            *scope, "stack(2, high, true, low, false) AS (member, has_lower)"
        )
        .groupBy(*scope, "member")
        .agg(F.expr("bool_or(has_lower) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
