"""Row counts and minimum row count validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ROWS = 1000

# Validation statuses and their messages.
VALID, VALID_MESSAGE = "valido", "Quantidade OK"
INVALID = "nvalido"
INVALID_MESSAGE = "Quantidade não OK"


def row_count(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    expected: DataFrame | None = None,
    name: str = "qtd",
) -> DataFrame:
    """Count rows per group, including duplicates and rows with nulls.

    If ``expected`` is given, left join the counts onto it, so that empty groups get a count of 0.
    """
    counts_df = df.groupBy(*group_cols).agg(F.expr(f"count(*) AS {name}"))
    if expected is None:
        return counts_df
    # Both sides have one row per group and grow with the data, so use a sort-merge join instead of a broadcast.
    return expected.join(counts_df.hint("merge"), list(group_cols), "left").withColumn(
        name, F.expr(f"coalesce({name}, 0)")
    )


def validate_row_counts(
    counts_df: DataFrame, min_rows: int | Column = MIN_ROWS
) -> DataFrame:
    """Add ``verdict``: valid if ``qtd`` is at least ``min_rows``, invalid if it is lower or null."""
    return counts_df.withColumn(
        "verdict", F.when(F.col("qtd") >= min_rows, VALID).otherwise(INVALID)
    )
